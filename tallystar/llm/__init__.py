"""Text corpus preprocessing for language-model training: filtering, deduplication, scanning and sequence packing.

Every operator takes a DataFrame with a ``text`` column and, where documented, a ``doc_id``. Unless its docstring says
otherwise:

- null text is treated as an empty string, and long text is never truncated;
- every input row produces a result, so duplicate rows produce duplicate results, and ids may be null or duplicated;
- an empty input produces an empty output;
- an output column overwrites any input column of the same name; all other columns are preserved, regardless of name.

Nothing else in the library depends on this package.
"""
