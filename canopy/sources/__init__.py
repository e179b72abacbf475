"""Typed readers and decoders: every input is read with a declared schema."""
