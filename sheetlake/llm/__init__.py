"""Text preprocessing for language model training: scanning, filtering, deduplication, mixing and packing.

The operators take documents as a DataFrame with an integer `doc_id` and a string `text`. Both may contain
duplicates or nulls, and additional columns may have any name. Offsets are zero-based, measured in code points
or words, and end offsets are exclusive.
"""
