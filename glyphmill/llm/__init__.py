"""Prepare text corpora for language-model training: filter, deduplicate, tokenise, pack and archive."""
