"""Fixed values that define the filing data sets.

They are parameters of the jobs; these are the defaults.
"""

# Fixed-width layout of a quarterly form index: (name, 0-based start, width);
# a width of None runs to the end of the line.
INDEX_FIELDS = (
    ("form_type", 0, 16),
    ("company_name", 16, 62),
    ("cik", 78, 12),
    ("date_filed", 90, 12),
    ("file_name", 102, None),
)
INDEX_HEADER_PREFIX = "Form Type"
INDEX_SEPARATOR_PREFIX = "---"
CIK_WIDTH = 10

# Forms of asset-level reports and of the final prospectus.
ASSET_REPORT_FORMS = ("ABS-EE", "ABS-EE/A")
AMENDMENT_FORM = "ABS-EE/A"
PROSPECTUS_FORM = "424B2"

# Company-name keywords of auto and vehicle deals, matched as substrings of the
# upper-cased name, in this order.
AUTO_KEYWORDS = (
    "AUTO", "VEHICLE", "CARMAX", "TOYOTA", "FORD", "HYUNDAI", "HONDA",
    "NISSAN", "DAIMLER", "MERCEDES", "HARLEY-DAVIDSON", "VOLKSWAGEN",
)

# Tags whose presence in a filing text marks a commercial-mortgage deal
# (case-sensitive).
CMBS_MARKERS = ("<NumberProperties>", "<propertyName>", "<propertyAddress>")

# Asset children that make an asset with a property a loan record.
LOAN_FIELDS = (
    "originalLoanAmount", "originationDate", "maturityDate",
    "originalInterestRatePercentage", "interestRateSecuritizationPercentage",
    "NumberProperties", "NumberPropertiesSecuritization",
)
PROPERTY_COUNT_FIELDS = ("NumberProperties", "NumberPropertiesSecuritization")

# Repeatable code fields, comma-joined in document order.
CODE_FIELDS = (
    "repurchaseReplacementReasonCode", "liquidationPrepaymentCode",
    "workoutStrategyCode", "modificationCode",
)

# Date layouts tried in order for dictionary datetime fields.
DATE_FORMATS = ("M-d-yyyy", "yyyy-M-d", "M/d/yyyy")

# Boolean tokens of dictionary boolean fields; anything else is null.
TRUE_TOKENS = ("True", "true", "T", "1")
FALSE_TOKENS = ("False", "false", "F", "0")

# Columns the pipeline sets from the filing index, overriding XML of the same name.
LOAN_PROVENANCE = (
    "CIK", "trustName", "prospectusDate", "formType", "dateFiled",
    "accessionNumber", "loanID",
)
PROPERTY_PROVENANCE = LOAN_PROVENANCE + ("propertyID",)

# Dictionary type name -> Spark SQL type.
DICTIONARY_TYPES = {
    "string": "string",
    "float": "double",
    "int": "bigint",
    "boolean": "boolean",
    "datetime": "date",
}

# Download locations.
DEFAULT_BASE_URL = "https://filings.example.net/Archives/"
INDEX_URL_TEMPLATE = "full-index/{year}/QTR{quarter}/form.idx"
INDEX_FILE_TEMPLATE = "full-index/{year}Q{quarter}_form.idx"
DEFAULT_CALENDAR_START = "2016-11-23"

ASSET_BLOCK_OPEN = "<assetData"
ASSET_BLOCK_CLOSE = "</assetData>"
