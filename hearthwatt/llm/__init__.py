"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Every operator takes DataFrames and returns a DataFrame. Unless documented otherwise, it preserves all
input rows and columns, and any column it adds overwrites an existing column of the same name.
Nothing else in the library depends on this package.
"""
