"""Preparing text for language-model training: chat markup, near duplicates, secrets, URL rules,
language, packing, line cleaning, fingerprints, source mixing and toxicity."""
