"""Column expressions and decoders used by the operators.

Everything here is built from Spark's own functions, so it runs in the JVM
(no Python per row). ``decode_status`` and ``decode_change`` take and return
DataFrames so that each JSON text is parsed once, in its own projection.
"""

from curbstone.functions.columns import (
    counter_delta, decode_change, decode_status, enriched_json, street_json, street_of,
)

__all__ = ["counter_delta", "decode_change", "decode_status", "enriched_json", "street_json",
           "street_of"]
