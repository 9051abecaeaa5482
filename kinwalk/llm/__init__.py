"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame with an integer `doc_id` and a `text` column.
They read only their documented columns, so additional columns may have any name. Nothing else in the
library depends on this package.
"""

from kinwalk.functions.shipping import register_module_by_value

register_module_by_value(__name__)
