"""Monthly pipeline stages. Each reads upstream outputs from the lake and can be rerun."""
