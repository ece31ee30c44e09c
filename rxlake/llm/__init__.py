"""Operators that prepare text for training language models: filtering,
deduplication, decontamination, packing, sharding and archiving at scale."""
