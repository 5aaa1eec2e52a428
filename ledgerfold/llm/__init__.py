"""Text preprocessing for language-model training: filtering, deduplication, decontamination and packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. Unless an operator says
otherwise, every row is a document, even if it is a duplicate or its id is null; other columns pass through
unchanged, except that an output column replaces one of the same name; and empty input produces empty output.
"""
