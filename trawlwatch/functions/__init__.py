"""Row-level column expressions for log lines, paths, IP addresses and detection rules."""
