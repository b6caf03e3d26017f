"""Schemas, readers, raw input parsers and job output tables."""
