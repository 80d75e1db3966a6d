"""DataFrame-to-DataFrame analyses, one module per subject.

Operators take the raw landed tables and deduplicate redelivered records themselves, at the point where the
rows are narrowest. They do not read files or write tables.

An argument named ``hot`` lists the skewed captures that are too large for one task, as returned by
``hot_keys.find_hot_groups``. It only affects how the work is partitioned, never the result.
"""
