"""Preparing text corpora for language-model training.

Operators over a table of documents: quality scoring and filtering, line and
near-duplicate removal, tokenizing, packing, chat formatting, language-model
and toxicity scores, and near-duplicate vectors.  Each operator takes and
returns DataFrames; :mod:`sensorlab.llm.jobs` applies them to whole tables.
"""

from sensorlab.functions.shipping import ship_by_value

ship_by_value(__name__)
