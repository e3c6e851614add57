"""Corpus preparation for language-model training: filtering, deduplication, mixing, sharding and tokenisation.

Nothing else in the library depends on this package. Its operators follow these conventions:

* They read only the columns they specify, so extra columns cannot cause name collisions.
* Null text is treated as an empty string, and an empty input produces an empty result.
* Scoring and encoding operators process each row independently, even if its id is null or duplicated.
* Cross-row operators use an integer id as the key. Rows with a null id are dropped, and the rest are
  deduplicated by keeping the maximum row per id (:func:`creditloom.llm.groups.deduplicate_by_id`).
* Texts are never truncated. A task needs memory for a few megabytes of text or for its longest document.
"""
