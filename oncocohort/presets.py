"""Registry text values that the recodes and cohort rules compare against.

These are the category labels of the esophageal cancer registry extract. They
are data, not logic: each tuple lists the raw labels in their natural order.
"""

from __future__ import annotations

# Death causes that remove a row from the study (deaths not due to this cancer).
OTHER_CAUSE_DEATHS = (
    "Dead (attributable to causes other than this cancer dx)",
    "Dead (missing/unknown COD)",
)

# Median household income bands grouped as low and high; every other band is medium.
INCOME_LOW = ("$40,000 - $44,999", "$45,000 - $49,999", "$50,000 - $54,999", "$55,000 - $59,999")
INCOME_HIGH = ("$100,000 - $109,999", "$110,000 - $119,999", "$120,000+")

# Sequence numbers that mark the first primary tumor.
FIRST_PRIMARY = ("One primary only", "1st of 2 or more primaries")

# Grade labels recognised at the end of the grade text.
GRADES = ("Grade I", "Grade II", "Grade III", "Grade IV")

# Summary stage labels and their short names.
SUMMARY_STAGE = {
    "Distant site(s)/node(s) involved": "Dist+LN",
    "Unknown/unstaged/unspecified/DCO": "unknown",
    "Localized only": "Local",
    "Regional by direct extension only": "Regi+Ext",
    "Regional lymph nodes involved only": "Reg+LN",
    "Regional by both direct extension and lymph node involvement": "Reg+Ext/LN",
}

# Histology groups by leading morphology code.
HISTOLOGY = (
    ("8000/3:", "Neoplasm"),
    ("8010/3:", "Carcinoma"),
    ("8070/3:", "SCC"),
    ("8071/3:", "SCC_keratinizing"),
    ("8140/3:", "Adenocarcinoma"),
    ("8490/3:", "SRC_carcinoma"),
)

# Site-specific surgery codes with a name of their own, then inclusive code ranges.
SURGERY_CODES = {0: "No_surgery", 30: "Partial_esophagectomy", 40: "Total_esophagectomy",
                 80: "Esophagectomy", 90: "Surgery"}
SURGERY_RANGES = ((10, 19, "Local_destruction"), (20, 29, "Local_excision"), (50, 60, "Esophagectomy+"))

# Order of radiation and surgery, grouped.
RAD_BEFORE = ("Radiation prior to surgery", "Radiation before and after surgery")
RAD_AFTER = ("Radiation after surgery", "Surgery both before and after radiation")

# Radiation labels meaning no radiation was given.
NO_RADIATION = ("None/Unknown", "Refused (1988+)")

# Unknown-value codes of the collaborative-stage fields.
UNKNOWN_SIZE = (888, 999)
UNKNOWN_EXTENSION = (999,)
UNKNOWN_NODES = (999,)
UNKNOWN_METS = (99,)
UNKNOWN_SURGERY = (99,)
UNKNOWN_SCOPE = "Unknown or not applicable"

# Size classes 990..995 as millimetres (990 is "microscopic focus", counted as 10).
SIZE_CLASSES = {990: 10, 991: 90, 992: 190, 993: 290, 994: 390, 995: 490}
SIZE_DIFFUSE = 998

# Raw columns that may be missing in a complete cohort row (their recodes fill them).
COHORT_NULLABLE = ("abstractor_note", "sequence_number", "radiation", "income", "grade",
                   "rural_urban", "histologic_behavior", "surg_rad_sequence", "scope_regional_ln")

FIVE_YEARS = 60
AGE_RANGE = (20, 80)
