"""Preparing text for language-model training: tokens, duplicates, languages, licences, packing."""
