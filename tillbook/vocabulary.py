"""Labels used by the back office.  The stored values are Thai; glosses in comments."""

from __future__ import annotations

# Product categories: bakery, dessert, ingredient, packaging, drink.
PRODUCT_CATEGORIES = ("เบเกอรี่", "ของหวาน", "วัตถุดิบ", "บรรจุภัณฑ์", "เครื่องดื่ม")
#: Category given to a product when none is supplied (bakery).
DEFAULT_CATEGORY = "เบเกอรี่"

# Payment types: cash, transfer.
PAYMENT_TYPES = ("เงินสด", "เงินโอน")
DEFAULT_PAYMENT_TYPE = "เงินสด"

# Sale types: general, add-on, cake, tour bus.
SALE_TYPES = ("ทั่วไป", "เสริม", "เค้ก", "รถทัวร์")
DEFAULT_SALE_TYPE = "ทั่วไป"

# Expense categories: supplies, water, electricity, salary, other.
EXPENSE_CATEGORIES = ("ซื้อของเข้า", "ค่าน้ำ", "ค่าไฟ", "เงินเดือน", "อื่นๆ")

#: Low-stock threshold of a product when none is supplied.
DEFAULT_LOW_STOCK_THRESHOLD = 10

# Stock status codes and their Thai captions: out of stock, running low, normal.
STOCK_STATUS_CAPTIONS = {"out": "หมดสต็อก", "low": "ใกล้หมด", "ok": "ปกติ"}

# Thai short month names, January to December.
THAI_SHORT_MONTHS = (
    "ม.ค.", "ก.พ.", "มี.ค.", "เม.ย.", "พ.ค.", "มิ.ย.",
    "ก.ค.", "ส.ค.", "ก.ย.", "ต.ค.", "พ.ย.", "ธ.ค.",
)

# Thai short weekday names, Sunday to Saturday.
THAI_SHORT_WEEKDAYS = ("อา.", "จ.", "อ.", "พ.", "พฤ.", "ศ.", "ส.")

#: Offset from the Common Era to the Buddhist Era used on Thai documents.
BUDDHIST_ERA_OFFSET = 543

#: Shown in place of a product name when a taking names no known product.
NO_PRODUCT = "-"
#: Shown in place of an empty movement note on statements (em dash).
NO_NOTE = "—"
