"""Column-level helpers and the study's fixed domain."""
