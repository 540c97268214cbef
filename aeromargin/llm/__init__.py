"""Text corpus preprocessing for language model training.

Each module implements one DataFrame-to-DataFrame operator. ``jobs`` applies them to stored
tables, and ``common`` contains shared utilities. The rest of the library does not depend on them.

Unless its docstring says otherwise, an operator

- treats null text as an empty string and replaces invalid UTF-8 bytes with U+FFFD;
- processes every text in full, without truncation;
- returns one row per input row: duplicates are preserved, and empty input gives empty output;
- preserves the input columns, except that an added column replaces any with the same name.
"""
