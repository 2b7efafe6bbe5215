"""English aliases for the record's column names, and column expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, lower, sort_array

from rxmirror.functions.text import is_non_empty, split_list

KEY = "sodangky"
FORMER_NUMBER = "sodangkycu"
DRUG_ID = "idthuoc"
DRUG_NAME = "tenthuoc"
DRUG_CLASS = "phanloaithuocenum"

REGISTRANT = "congtydangkyid"
REGISTRANT_NAME = "tencongtydangky"
REGISTRANT_ADDRESS = "diachidangky"
REGISTRANT_COUNTRY = "nuocdangky"

MANUFACTURER = "congtysanxuatid"
MANUFACTURER_NAME = "tencongtysanxuat"
MANUFACTURER_ADDRESS = "diachisanxuat"
MANUFACTURER_COUNTRY = "nuocsanxuat"

DOSAGE_FORM = "dangbaoche"
INGREDIENTS = "hoatchatchinh"
STRENGTHS = "hamluong"
STANDARD = "tieuchuan"
SHELF_LIFE = "tuoitho"

ISSUED = "ngaycapsodangky"
EXPIRY = "ngayhethansodangky"
RENEWED = "ngaygiahansodangky"
WITHDRAWAL_LETTER = "thongtinrutsodangky"
CREATED = "creationtime"
VERSION = "lastmodificationtime"

DRUG_CLASSES = (1, 2, 3, 4)


def is_withdrawn() -> Column:
    """Return whether a registration is withdrawn, i.e. has a non-empty withdrawal letter."""
    return is_non_empty(WITHDRAWAL_LETTER)


def ingredient_set() -> Column:
    """Return a registration's distinct active ingredients, lower-cased and sorted."""
    return sort_array(array_distinct(split_list(lower(INGREDIENTS))))
