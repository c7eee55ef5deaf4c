"""DataFrame transformations from raw log lines to verdicts, and supporting skew-safe utilities."""
