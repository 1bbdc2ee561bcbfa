"""The five curation jobs and the full and incremental builds that run them."""
