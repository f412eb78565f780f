"""Operators for building language-model training data: deduplication, filtering,
decontamination, mixing and token output over tables of documents, pages and vectors."""
