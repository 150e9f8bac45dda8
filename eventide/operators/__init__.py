"""DataFrame operators: decoding, window reports, lateness, upserts."""
