"""Text preprocessing for LLM training: filtering, deduplication, redaction and token files.

Operators take a DataFrame of documents with a ``text`` column and, if they need to identify
documents, an integer ``doc_id``. Unless an operator documents otherwise:

* null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD;
* each input row produces one output row, even if it is a duplicate or its ``doc_id`` is null;
* an empty input produces an empty output;
* other columns never affect the result, and are overwritten if an output column has the same name.
"""
