"""Build validation checks and audit reports on feeds, consent filters and the training table."""
