"""Operations on text corpora for language models: scoring, encoding, filtering, duplicate search and packing."""
