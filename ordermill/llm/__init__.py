"""Training-data operators: mixing, de-duplication, packing, search, language, extraction, sharding, secrets."""
