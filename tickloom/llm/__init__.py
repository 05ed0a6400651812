"""Preparing text corpora for language-model training: filtering, near-duplicate removal,
secret and licence scans, fingerprints, archives, mixing, sharding and packing."""
