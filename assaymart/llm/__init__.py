"""Text preparation for language models: filtering, deduplication, mixing, tokenization, sharding and vector search.

The rest of the library does not depend on this package. See :mod:`assaymart.llm.documents` for the assumptions that
all operators make about a corpus.
"""
