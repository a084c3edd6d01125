"""DataFrame operators: newest-per-key, skew-safe ordered scans, commit
timeline logic and merge-on-read table reads."""
