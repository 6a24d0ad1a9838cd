"""DataFrame operators: version detection, latest rows, upserts, sequences, comparisons."""
