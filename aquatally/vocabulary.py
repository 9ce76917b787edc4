"""Domain constants and reference codes for the monitoring program."""

# Sentinel strings that represent missing values in the source data.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Result signs for readings below the reporting limit and for measured values.
BELOW_LIMIT_SIGN = "<"
MEASURED_SIGN = "="

# Conversion factors from other lab units to micrograms per liter.
MICROGRAMS_PER_UNIT = {"ng/L": 0.001, "mg/L": 1000.0}

# Contaminants detected often enough to characterize a system's contamination.
COMMON_CONTAMINANTS = (
    "PFBA",
    "PFBS",
    "PFHpA",
    "PFHxA",
    "PFHxS",
    "PFOA",
    "PFOS",
    "PFPeA",
)

# Contaminants detected too rarely to be published.
RARE_CONTAMINANTS = (
    "PFDA",
    "PFUnA",
    "8:2 FTS",
    "PFHpS",
    "NFDHA",
    "ADONA",
    "PFDoA",
    "4:2 FTS",
    "PFMPA",
    "NMeFOSAA",
    "PFMBA",
    "NEtFOSAA",
    "9Cl-PF3ONS",
    "PFTrDA",
    "11Cl-PF3OUdS",
    "PFTA",
    "PFEESA",
    "PFPeS",
    "HFPO-DA",
    "PFNA",
    "6:2 FTS",
)

# Number of contaminants a fully monitored system is tested for.
FULL_PANEL_SIZE = len(COMMON_CONTAMINANTS) + len(RARE_CONTAMINANTS)

# A contaminant with fewer detections than this counts as rare.
MIN_DETECTIONS = 1000

# State codes of the territories and the tribal nation excluded from published results.
TERRITORIES = ("AS", "GU", "MP", "VI", "PR", "NN")

# Questions that systems answer when submitting samples.
OCCURRENCE_QUESTION = "PFASOccurrence"
SOURCES_QUESTION = "PotentialPFASSources"
SOURCE_DETAIL_QUESTION = "PotentialPFASSourcesDetail"
TREATMENT_QUESTION = "PFASTreatment"

# Answers to the two yes/no questions, most informative first. DK is "don't know".
ANSWER_PRECEDENCE = ("Yes", "DK", "No")

# The only treatment code that means "no treatment".
NO_TREATMENT_CODE = "NMT"

# Maps each reportable type of nearby contamination source to its flag column.
SOURCE_FLAGS = {
    "AO": "src_airport",
    "MB": "src_military_base",
    "MF": "src_manufacturing",
    "FT": "src_fire_training",
    "CW": "src_chemical_waste",
    "WM": "src_waste_mgmt",
    "FM": "src_farm",
    "FP": "src_fire_station",
    "CC": "src_chemical_company",
    "MM": "src_mining",
    "PC": "src_plating_chrome",
    "SC": "src_semiconductor",
    "TA": "src_textile_apparel",
    "HW": "src_hazardous_waste",
    "PR": "src_paper_recycling",
    "OG": "src_oil_gas",
    "PP": "src_paper_pulp",
    "CE": "src_chemical_electronics",
    "FF": "src_food_processing",
    "UW": "src_upstream_wwtp",
    "CT": "src_coating_tanning",
    "PS": "src_pfas_spill",
    "UT": "src_upstream_discharge",
    "OT": "src_other",
}
SOURCE_CODES = tuple(SOURCE_FLAGS)
SOURCE_COLUMNS = tuple(SOURCE_FLAGS.values())

# Registry codes for groundwater and surface water, and for an active system.
WATER_SOURCES = ("GW", "SW")
ACTIVE_SYSTEM = "A"

# Registry codes for local, private, mixed and state ownership.
OWNER_TYPES = ("L", "P", "M", "S")

# Inclusive upper population bounds for small and medium systems.
SMALL_SYSTEM_POPULATION = 3_300
MEDIUM_SYSTEM_POPULATION = 10_000
