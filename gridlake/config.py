"""Domain configuration: feed layouts, cleaning bounds, labels and keywords.

Operators take column names and bounds as arguments; this module holds the
values the energy and weather feeds use.
"""

# Text form of every delivered time value: local wall clock with a UTC offset.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"
# Text form of an hour inside hashed keys, always rendered in UTC.
KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Raw weather feed: exact column names in their required order.
WEATHER_COLUMNS = [
    "dt_iso", "city_name", "temp", "temp_min", "temp_max", "pressure", "humidity",
    "wind_speed", "wind_deg", "rain_1h", "rain_3h", "snow_3h", "clouds_all",
    "weather_id", "weather_main", "weather_description", "weather_icon",
]
WEATHER_TYPES = {
    "dt_iso": "string", "city_name": "string", "temp": "double", "temp_min": "double",
    "temp_max": "double", "pressure": "bigint", "humidity": "bigint", "wind_speed": "double",
    "wind_deg": "bigint", "rain_1h": "double", "rain_3h": "double", "snow_3h": "double",
    "clouds_all": "bigint", "weather_id": "bigint", "weather_main": "string",
    "weather_description": "string", "weather_icon": "string",
}

# Raw grid feed: required names besides the generation columns, which are
# recognised by their prefix.
GRID_REQUIRED = [
    "time", "forecast_solar_day_ahead", "forecast_wind_offshore_eday_ahead",
    "forecast_wind_onshore_day_ahead", "total_load_forecast", "total_load_actual",
    "price_day_ahead", "price_actual", "bidding_zone",
]
GENERATION_PREFIX = "generation_"
GRID_COLUMNS = [
    "time", "bidding_zone",
    "generation_biomass", "generation_fossil_brown_coal_or_lignite",
    "generation_fossil_coal_derived_gas", "generation_fossil_gas",
    "generation_fossil_hard_coal", "generation_fossil_oil", "generation_fossil_oil_shale",
    "generation_fossil_peat", "generation_geothermal",
    "generation_hydro_pumped_storage_aggregated",
    "generation_hydro_pumped_storage_consumption",
    "generation_hydro_run_of_river_and_poundage", "generation_hydro_water_reservoir",
    "generation_marine", "generation_nuclear", "generation_other",
    "generation_other_renewable", "generation_solar", "generation_waste",
    "generation_wind_offshore", "generation_wind_onshore",
    "forecast_solar_day_ahead", "forecast_wind_offshore_eday_ahead",
    "forecast_wind_onshore_day_ahead", "total_load_forecast", "total_load_actual",
    "price_day_ahead", "price_actual",
]
GRID_TEXT_COLUMNS = ["generation_hydro_pumped_storage_aggregated", "forecast_wind_offshore_eday_ahead"]
GRID_TYPES = {c: ("string" if c in GRID_TEXT_COLUMNS or c in ("time", "bidding_zone") else "double")
              for c in GRID_COLUMNS}

# Cleaning of the grid feed.
GRID_PRESENCE_COLUMN = "generation_fossil_brown_coal_or_lignite"
GRID_MEDIAN_FILL = [
    "generation_biomass", "generation_fossil_oil", "generation_hydro_pumped_storage_consumption",
    "generation_hydro_run_of_river_and_poundage", "generation_marine", "generation_waste",
    "total_load_actual",
]
TEXT_PLACEHOLDER = "Unknown"

# Cleaning of the weather feed: Kelvin to Celsius, m/s to km/h, then inclusive bounds.
KELVIN_OFFSET = 273.15
MS_TO_KMH = 3.6
PRESSURE_BOUNDS = (800, 1100)
WIND_KMH_BOUNDS = (0, 248)

# Weather quality rules: inclusive ranges that a passing value lies in.
WEATHER_RANGE_RULES = {
    "temp_range": ("temp", 238.15, 321.15),
    "temp_min_range": ("temp_min", 238.15, 321.15),
    "temp_max_range": ("temp_max", 238.15, 321.15),
    "ud_celsius": ("temp", -50, 60),
    "pressure_range": ("pressure", 800, 1100),
    "wind_speed_range": ("wind_speed", 0, 68.88),
}
WEATHER_NON_NEGATIVE_RULES = {
    "rain_1h_positive": "rain_1h", "rain_3h_positive": "rain_3h", "snow_3h_positive": "snow_3h",
}
WEATHER_PERCENT_RULES = {"humidity_percentage": "humidity", "clouds_all_percentage": "clouds_all"}
WIND_DEG_BOUNDS = (0, 360)
# ud_kmh passes every row when the mean wind speed is above this figure.
KMH_MEAN_THRESHOLD = 7

# Allowed condition groups of weather_main, compared exactly.
WEATHER_MAIN_ALLOWED = ["clear", "clouds", "rain", "drizzle", "mist", "fog", "snow", "thunderstorm"]

# Keywords that mark a generation column as renewable (case-sensitive substring match).
RENEWABLE_KEYWORDS = ["biomass", "geothermal", "renewable", "hydro", "marine", "solar", "wind"]
# Word that marks a generation column as fossil.
FOSSIL_KEYWORD = "fossil"

# Display labels of the generation sources, keyed by the column name after 'generation_'.
ENERGY_LABELS = {
    "biomass": "Biomasa",
    "fossil_brown_coal_or_lignite": "Carbón pardo o lignito",
    "fossil_coal_derived_gas": "Gas derivado del carbón",
    "fossil_gas": "Gas fósil",
    "fossil_hard_coal": "Carbón duro",
    "fossil_oil": "Petróleo fósil",
    "fossil_oil_shale": "Esquisto bituminoso",
    "fossil_peat": "Turba fósil",
    "geothermal": "Geotérmica",
    "hydro_pumped_storage_aggregated": "Bombeo hidráulico agregado",
    "hydro_pumped_storage_consumption": "Consumo de bombeo hidráulico",
    "hydro_run_of_river_and_poundage": "Hidráulica fluyente y embalsada",
    "hydro_water_reservoir": "Embalse hidráulico",
    "marine": "Energía marina",
    "nuclear": "Nuclear",
    "other": "Otras",
    "other_renewable": "Otras renovables",
    "solar": "Solar",
    "wind_offshore": "Eólica marina",
    "wind_onshore": "Eólica terrestre",
}
# Generation column kept out of the generation fact and the energy-type dimension.
EXCLUDED_GENERATION = "generation_waste"

# Generation columns summed into total_renewable_generation (the text column is read as a number).
RENEWABLE_SUM_COLUMNS = [
    "generation_biomass", "generation_geothermal", "generation_hydro_pumped_storage_consumption",
    "generation_hydro_run_of_river_and_poundage", "generation_hydro_water_reservoir",
    "generation_marine", "generation_other_renewable", "generation_solar",
    "generation_wind_offshore", "generation_wind_onshore",
    "generation_hydro_pumped_storage_aggregated",
]

# The grid operator's own forecasts, never used as model features.
OPERATOR_FORECASTS = ["forecast_solar_day_ahead", "forecast_wind_onshore_day_ahead",
                      "total_load_forecast", "price_day_ahead"]

# Forecast targets and their silver columns.
TARGETS = {"load": "total_load_actual", "price": "price_actual",
           "renewables": "total_renewable_generation"}
HORIZONS = [1, 2, 3, 4, 5, 6]

# Heavy boosted-tree settings for full training, and a light preset for routine runs.
GBT_FULL = {"maxIter": 1700, "maxDepth": 8, "subsamplingRate": 0.8, "stepSize": 0.005}
GBT_LIGHT = {"maxIter": 20, "maxDepth": 3, "subsamplingRate": 0.8, "stepSize": 0.1, "minInstancesPerNode": 20}
