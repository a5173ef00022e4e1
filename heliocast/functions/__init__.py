"""Column -> Column helpers; all built-in Spark expressions, no UDFs."""

from heliocast.functions.columns import (
    cap_forecast,
    combine_peaks,
    encode_site,
    floor_negative,
    hour_floor,
    mask_false_zeros,
    midnight_offset,
    round_energy,
    site_code_from_name,
    zero_below,
)
