"""Fixed values of the forecasting job.

Values whose exact spelling matters for compatibility with existing tables
(parameter names, meter exclusions, forecast id) are stated here once.
"""

from __future__ import annotations

import datetime as _dt

# The 46 hourly weather parameters of the provider, in the column order of
# the weather history table and of the provider's response rows.
WEATHER_PARAMS: tuple[str, ...] = (
    "HRES_10U_FRCST_GEOOBJ",
    "HRES_10V_FRCST_GEOOBJ",
    "HRES_DEWP_FRCST_GEOOBJ",
    "HRES_TEMP_FRCST_GEOOBJ",
    "HRES_CAPE_FRCST_GEOOBJ",
    "HRES_CDIR_FRCST_GEOOBJ",
    "HRES_CP_FRCST_GEOOBJ",
    "HRES_DSRP_FRCST_GEOOBJ",
    "HRES_E_FRCST_GEOOBJ",
    "HRES_FDIR_FRCST_GEOOBJ",
    "HRES_HCC_FRCST_GEOOBJ",
    "HRES_I10FG_FRCST_GEOOBJ",
    "HRES_ILSPF_FRCST_GEOOBJ",
    "HRES_LCC_FRCST_GEOOBJ",
    "HRES_LSP_FRCST_GEOOBJ",
    "HRES_LSPF_FRCST_GEOOBJ",
    "HRES_MCC_FRCST_GEOOBJ",
    "HRES_MSL_FRCST_GEOOBJ",
    "HRES_PEV_FRCST_GEOOBJ",
    "HRES_PTYPE_FRCST_GEOOBJ",
    "HRES_RSN_FRCST_GEOOBJ",
    "HRES_SD_FRCST_GEOOBJ",
    "HRES_SF_FRCST_GEOOBJ",
    "HRES_SKT_FRCST_GEOOBJ",
    "HRES_SP_FRCST_GEOOBJ",
    "HRES_SSR_FRCST_GEOOBJ",
    "HRES_SSRC_FRCST_GEOOBJ",
    "HRES_SSRD_FRCST_GEOOBJ",
    "HRES_SSRDC_FRCST_GEOOBJ",
    "HRES_STR_FRCST_GEOOBJ",
    "HRES_STRC_FRCST_GEOOBJ",
    "HRES_STRDC_FRCST_GEOOBJ",
    "HRES_SUND_FRCST_GEOOBJ",
    "HRES_TCC_FRCST_GEOOBJ",
    "HRES_TCW_FRCST_GEOOBJ",
    "HRES_TCWV_FRCST_GEOOBJ",
    "HRES_PREC_FRCST_GEOOBJ",
    "HRES_TPRATE_FRCST_GEOOBJ",
    "HRES_UVB_FRCST_GEOOBJ",
    "HRES_VIS_FRCST_GEOOBJ",
    "HRES_100U_FRCST_GEOOBJ",
    "HRES_100V_FRCST_GEOOBJ",
    "HRES_100S_FRCST_GEOOBJ",
    "HRES_100A_FRCST_GEOOBJ",
    "HRES_10S_FRCST_GEOOBJ",
    "HRES_10A_FRCST_GEOOBJ",
)

# Downward solar radiation at the surface, J/m^2 per hour.
SOLAR_RADIATION = "HRES_SSRD_FRCST_GEOOBJ"

# Meter codes whose channels never give labels, matched anywhere in the point name.
EXCLUDED_METER_CODES: tuple[str, ...] = (
    "GVIE0001",
    "GVIE0012",
    "GVIE0416",
    "GVIE0167",
    "GVIE0007",
    "GVIE0987",
    "GVIE0988",
    "GVIE0989",
    "GVIE0991",
    "GVIE0994",
    "GVIE1372",
)

# Meter point names of generation channels: this prefix, then '{GVIE' later.
GENERATION_NAME_PATTERN = "Генерация%{GVIE%"
# Parameter id of active generation in the meter database.
GENERATION_PARAM_ID = 153

# Solar site families the forecast covers and the digit each one becomes in
# the numeric site code, applied in this order.
SITE_FAMILY_DIGITS: tuple[tuple[str, str], ...] = (
    ("GVIE", "1"),
    ("GKZ", "2"),
    ("GROZ", "3"),
)

# Identifier of this forecast model in the forecast table.
FORECAST_ID = "27"
# Multiplier applied to the raw ensemble prediction before bounding.
BIAS_COEFFICIENT = 1.0
# Capacity is registered in MW; meters and forecasts are in kW.
MW_TO_KW = 1000.0
# Seasonal peaks below this many kWh are treated as no generation.
SEASONAL_PEAK_FLOOR = 50.0

# Lookbacks in days, counted from midnight of the run date.
TRAINING_LOOKBACK_DAYS = 80
RECENT_PEAK_LOOKBACK_DAYS = 29

# Readings stamped before this are clock faults.
READINGS_START = _dt.datetime(2015, 4, 1)

# Default run instant; jobs never read the clock.
DEFAULT_RUN_TS = _dt.datetime(2024, 6, 15, 10, 0)

# Column share, depth, rate and the rest of the production model settings.
DEFAULT_MODEL_PARAMS = {
    "learning_rate": 0.018,
    "max_depth": 5,
    "subsample": 0.6,
    "colsample_bytree": 0.4,
    "min_child_weight": 16,
    "random_state": 1500,
    "lambda": 0.5036337875040199,
    "alpha": 6.383617215973705,
}
# Rounds without a new best validation error before boosting stops.
EARLY_STOPPING_PATIENCE = 200
# Trees per model in routine runs.  At the production rate of 0.018 they take
# in two thirds of what endless boosting would; each tree costs a chain of jobs.
DEFAULT_TREES = 60
