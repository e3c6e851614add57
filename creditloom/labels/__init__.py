"""Forward-looking default labels and sensitivity analyses of the labelling rule."""
