"""Prepare text corpora for language-model training: filtering, deduplication, mixing, export.

The operators take *documents*: a DataFrame with an integer `doc_id` and a `text` column. Unless
documented otherwise:

- null text is treated as an empty string, and long texts are never truncated;
- a null or duplicate `doc_id` is passed through like any other;
- an empty input produces an empty result with the usual schema;
- other columns are ignored, or preserved if the operator returns the documents. In that case,
  added columns replace existing columns of the same name.
"""
