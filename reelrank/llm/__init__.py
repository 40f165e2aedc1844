"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames, and ``jobs`` applies them to a directory of tables. The
rest of the library does not depend on this package.

Unless documented otherwise, each operator reads only the columns it names, so extra input columns
cannot collide with its own. Null text is treated as empty, and long texts are never truncated.
Every input row gets a result, including duplicate rows and rows with a null id; null ids sort last.
Empty input produces empty output.
"""
