"""Column roles of the input tables."""

# Scaled risk features, in the order used by the scaler and the vectors.
RISK_SCALED = [
    "cholesterol", "heart_rate", "exercise_hours_per_week", "stress_level",
    "sedentary_hours_per_day", "bmi", "triglycerides", "physical_activity_days_per_week",
    "sleep_hours_per_day",
]
# Categorical risk columns, dummy-encoded in this order.
RISK_CATEGORICAL = [
    "diabetes", "family_history", "smoking", "obesity", "alcohol_consumption",
    "previous_heart_problems", "medication_use", "sex", "diet", "country",
]
RISK_ID_COLUMNS = ["patient_id", "continent", "hemisphere"]
RISK_LABEL = "heart_attack_risk"

# Categorical panel columns (stored as numbers).
PANEL_CATEGORICAL = [
    "plan", "coins", "site", "female", "child", "fchild", "hlthg", "hlthf", "hlthp",
    "tookphys", "idp",
]
# Features of the four spending equations.
PANEL_EQUATION_FEATURES = ["xage", "linc", "coins", "black", "female", "educdec"]
# Scaled panel features of the prepared table.
PANEL_SCALED = [
    "black", "mhi", "educdec", "time", "inpmis", "mentvis", "mdvis", "notmdvis", "disea",
    "physlm", "mdeoff", "pioff", "lfam", "lpi", "xghindx", "lnum",
]
# Unscaled panel features of the prepared table.
PANEL_UNSCALED = ["xage", "linc"]
# Panel columns removed after the targets are derived.
PANEL_OUTCOMES = [
    "meddol", "inpdol", "income", "year", "outpdol", "drugdol", "suppdol", "mentdol",
    "totadm", "num", "ghindx", "logc", "fmde", "lnmeddol", "binexp",
]

# Survey measures split into a left and a right group for association scoring.
SURVEY_LEFT = ["dage_m", "agey_m", "shltc", "cesd", "bmi", "drinkn", "conde", "cogtot", "hsptim"]
SURVEY_RIGHT = ["puff", "timwlk", "hatotb", "iearn", "isret", "logiearn", "logisret", "loghspti",
                "loghatotb"]
# Education label meaning "17 years or more".
TOP_CODED_LABEL = "17.17+ yrs"
TOP_CODED_VALUE = 17
