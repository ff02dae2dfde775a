"""Declared schemas of the raw input tables.

Jobs read every table against its declared schema and stop on a mismatch,
so a changed upstream export fails loudly instead of being silently cast.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType()


def _schema(pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


def _float_array() -> T.ArrayType:
    return T.ArrayType(T.FloatType(), True)


# Person-year health spending panel (left table of the fusion).
SPEND_PANEL = _schema(
    [("rownames", L), ("zper", L), ("plan", I), ("site", I), ("coins", I), ("tookphys", I)]
    + [("year", D), ("income", D), ("xage", D)]
    + [("female", I), ("child", I), ("fchild", I)]
    + [("black", D), ("educdec", D), ("idp", I)]
    + [(c, D) for c in ["linc", "lfam", "lpi", "time", "outpdol", "drugdol", "suppdol",
                        "mentdol", "inpdol", "meddol", "totadm", "inpmis", "mentvis",
                        "mdvis", "notmdvis", "num", "mhi", "disea", "physlm", "ghindx"]]
    + [("mdeoff", L), ("pioff", D), ("hlthg", I), ("hlthf", I), ("hlthp", I)]
    + [(c, D) for c in ["xghindx", "lnum", "logc", "fmde", "lnmeddol", "binexp"]]
    + [("received_at", TS)]
)

# Patient cardiac risk cross-section (right table of the fusion).
RISK_PATIENTS = _schema(
    [("patient_id", S), ("age", I), ("sex", S), ("cholesterol", D), ("blood_pressure", S),
     ("heart_rate", D), ("diabetes", I), ("family_history", I), ("smoking", I),
     ("obesity", I), ("alcohol_consumption", I), ("exercise_hours_per_week", D),
     ("diet", S), ("previous_heart_problems", I), ("medication_use", I),
     ("stress_level", D), ("sedentary_hours_per_day", D), ("income", D), ("bmi", D),
     ("triglycerides", D), ("physical_activity_days_per_week", D),
     ("sleep_hours_per_day", D), ("country", S), ("continent", S), ("hemisphere", S),
     ("heart_attack_risk", I)]
)

SURVEY_CATEGORIES = [
    "mstat", "cendiv", "gender", "rahispan", "raracem", "ravetrn", "shlt", "depres",
    "effort", "sleepr", "smokev", "smoken", "hibp", "diab", "cancr", "lung", "heart",
    "strok", "psych", "arthr", "slfmem", "pstmem", "spcfac", "puffpos", "covs", "hiltc",
    "lbrf",
]
SURVEY_MEASURES = [
    "dage_m", "agey_m", "shltc", "cesd", "bmi", "drinkn", "conde", "cogtot", "hsptim",
    "puff", "timwlk", "hatotb", "iearn", "isret", "logiearn", "logisret", "loghspti",
    "loghatotb",
]

# Multi-wave ageing survey (source of the split-and-rematch experiment).
SURVEY_WAVES = _schema(
    [("hhidpn", L), ("wave", I), ("iwbeg", S), ("raedyrs", S)]
    + [(c, S) for c in SURVEY_CATEGORIES]
    + [(c, D) for c in SURVEY_MEASURES]
)

# Encoder training logs.
LOSS_TRACE = _schema(
    [("run_id", S), ("side", S), ("step", L), ("loss", D), ("logged_at", TS)]
)

# Embedded rows of the two sides.
ROW_VECTORS = _schema(
    [("vec_id", L), ("side", S), ("ordinal", L), ("source_row", L),
     ("encoded_vector", _float_array())]
)

# Quantisation codebook.
CODEBOOK = _schema([("code", I), ("embedding", _float_array())])

# Scores logged by earlier model runs.
RISK_SCORES = _schema([("patient_id", S), ("model", S), ("fold", I), ("score", D)])

DECLARED = {
    "spend_panel": SPEND_PANEL,
    "risk_patients": RISK_PATIENTS,
    "survey_waves": SURVEY_WAVES,
    "loss_trace": LOSS_TRACE,
    "row_vectors": ROW_VECTORS,
    "codebook": CODEBOOK,
    "risk_scores": RISK_SCORES,
}
