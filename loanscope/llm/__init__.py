"""Text corpus preparation for language model training.

Operators take DataFrames with at least ``doc_id`` and ``text``. Unless documented otherwise:

- Words are delimited by ASCII whitespace, and null text is treated as empty.
- Ids may be null or duplicated. Rows with the same id and text get the same result.
- Operators that add columns preserve the input columns, overwriting any with a conflicting name.
- Empty input produces an empty result with the usual schema.
"""

from loanscope.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
