"""Column-level helpers: host-style text matching, decoding, money and phonetic keys."""
