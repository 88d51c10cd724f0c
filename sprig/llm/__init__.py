"""Jobs that turn a crawled corpus into training data for language models.

Duplicate removal, quality and toxicity scores, benchmark decontamination,
main-text extraction, source mixing, exact vector search and token files.
Nothing else in the library depends on this subpackage.
"""
