"""Customer records, consent history and privacy request handling."""
