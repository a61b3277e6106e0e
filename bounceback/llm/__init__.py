"""Text preprocessing for language model training: extraction, filtering, search and packing.

Nothing else in the library imports this package. Unless an operator documents otherwise:

- documents have ``doc_id`` and ``text`` columns, and null text is treated as an empty string;
- texts are processed in full, and task memory scales with the longest text, not partition size;
- rows are processed independently, so duplicate rows produce duplicate results;
- extra columns are ignored by reports and preserved by filters, regardless of their names;
- empty input produces an empty result.
"""
