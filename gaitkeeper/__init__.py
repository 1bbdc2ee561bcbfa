"""Consent-aware curation of phone and device sensor feeds on Apache Spark."""
