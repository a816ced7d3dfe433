"""Field lists of the raw flat files, in file order."""

# Recall flat file: the first 24 positional fields (the consequence field is
# misspelled in the delivered header and kept that way in raw tables).
RECALL_FIELDS = [
    "RECORD_ID", "CAMPNO", "MAKETXT", "MODELTXT", "YEARTXT", "MFGCAMPNO", "COMPNAME", "MFGNAME",
    "BGMAN", "ENDMAN", "RCLTYPECD", "POTAFF", "ODATE", "INFLUENCED_BY", "MFGTXT", "RCDATE",
    "DATEA", "RPNO", "FMVSS", "DESC_DEFECT", "CONEQUENCE_DEFECT", "CORRECTIVE_ACTION", "NOTES",
    "RCL_CMPT_ID",
]

# Complaint flat file: 49 fields.
COMPLAINT_FIELDS = [
    "CMPLID", "ODINO", "MFR_NAME", "MAKETXT", "MODELTXT", "YEARTXT", "CRASH", "FAILDATE", "FIRE",
    "INJURED", "DEATHS", "COMPDESC", "CITY", "STATE", "VIN", "DATEA", "LDATE", "MILES",
    "OCCURENCES", "CDESCR", "CMPL_TYPE", "POLICE_RPT_YN", "PURCH_DT", "ORIG_OWNER_YN",
    "ANTI_BRAKES_YN", "CRUISE_CONT_YN", "NUM_CYLS", "DRIVE_TRAIN", "FUEL_SYS", "FUEL_TYPE",
    "TRANS_TYPE", "VEH_SPEED", "DOT", "TIRE_SIZE", "LOC_OF_TIRE", "TIRE_FAIL_TYPE",
    "ORIG_EQUIP_YN", "MANUF_DT", "SEAT_TYPE", "RESTRAINT_TYPE", "DEALER_NAME", "DEALER_TEL",
    "DEALER_CITY", "DEALER_STATE", "DEALER_ZIP", "PROD_TYPE", "REPAIRED_YN", "MEDICAL_ATTN",
    "VEHICLES_TOWED_YN",
]

# Investigation flat file: 11 fields.
INVESTIGATION_FIELDS = [
    "ACTION_NUMBER", "MAKE", "MODEL", "YEAR", "COMPNAME", "MFR_NAME", "ODATE", "CDATE", "CAMPNO",
    "SUBJECT", "SUMMARY",
]

COMPLAINT_DATES = ["FAILDATE", "DATEA", "LDATE", "PURCH_DT", "MANUF_DT"]
COMPLAINT_NUMBERS = ["INJURED", "DEATHS", "MILES", "OCCURENCES", "NUM_CYLS", "VEH_SPEED"]
COMPLAINT_FLAGS = ["CRASH", "FIRE", "MEDICAL_ATTN"] + [f for f in COMPLAINT_FIELDS if f.endswith("_YN")]


def conform_columns(df, aliases: dict[str, str] | None = None, order: list[str] | None = None,
                    squash: bool = False):
    """Trim and upper-case headers (``squash`` also drops spaces and underscores), apply aliases
    only where the target is absent, then put the official columns first and extras after."""
    from pyspark.sql import functions as F

    def clean(name: str) -> str:
        n = name.strip().upper()
        return n.replace(" ", "").replace("_", "") if squash else n

    renamed: dict[str, str] = {}
    for c in df.columns:
        renamed.setdefault(clean(c), c)
    for alias, target in (aliases or {}).items():
        a, t = clean(alias), clean(target)
        if a in renamed and t not in renamed:
            renamed[t] = renamed.pop(a)
    official = [c for c in (order or []) if c in renamed]
    extras = [c for c in renamed if c not in official]
    return df.select(*[F.col(f"`{renamed[c]}`").alias(c) for c in official + extras])
