"""Prepare text corpora and embeddings for language-model training.

Documents are rows with ``doc_id`` and ``text``; vectors are rows with ``vec_id`` and ``embedding``. Unless an operator
documents otherwise, empty input produces an empty result with the normal output schema, texts are never truncated,
and extra input columns never affect a result, regardless of their names. Nothing else in the library imports this
package.
"""
