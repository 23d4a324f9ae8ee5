"""Constants and defaults shared by all tables and jobs."""

from datetime import date

# The customer's tax ID, used as the join key across all tables.
DOCUMENT_COLUMN = "fiscaldocument"

# The two recognised bill statuses; any other status is neither paid nor unpaid.
PAID = "PAGO"
UNPAID = "NÃO PAGO"

# Tier and segment labels (gold, silver, bronze), ordered best to worst.
TIER_LABELS = ("OURO", "PRATA", "BRONZE")

# Placeholder for missing values in spreadsheets, concatenated strings and categories.
MISSING_TEXT = "NA"

# First month of the billing calendar.
CALENDAR_START = date(2010, 1, 1)

# Defaults are fixed rather than derived from the system clock, so runs are reproducible.
DEFAULT_RUN_DATE = date(2023, 9, 30)
DEFAULT_SEED = 1234
DEFAULT_SAMPLE_FRACTION = 0.1

# Cluster counts evaluated during model selection.
CANDIDATE_CLUSTER_COUNTS = tuple(range(2, 11))
