"""A small retail dataset of malformed and edge-case records. All rows, names and log lines are synthetic."""

from datetime import datetime
from decimal import Decimal

LARGE_ID = 5_000_000_001
MAX_AMOUNT = Decimal("9999999999999999.99")


def _make_line_rows(*prefix: str, lines: list[str]) -> list[tuple]:
    return [(*prefix, line) for line in lines]


DEPARTMENT_LINES = [
    "department_id|department_name",
    "2|Garden",
    "2|Garden again",
    "10|Toys|and games",
    "11|",
    "12",
    "-3|Negative",
    r"\N|Nameless",
    "",
]
CATEGORY_LINES = [
    "20|2|Tools",
    "20|2|Tools",
    "21|10|Dolls|and houses",
    "21|11| Moved ",
    "22|99|Unknown parent",
    r"23|\N|No parent",
    "x|010|Unreadable id",
    "24|-3",
    "25",
]
PRODUCT_LINES = [
    "1|20|Spade||9.99|spade.png",
    "2|21|Doll|A 🧸 with a ü|12.5|",
    "2|22|Doll|Moved|12,50|",
    "3|23|Kite|" + "long " * 4000 + "|1|kite.png|extra",
    "4|77|Lost|torn in",
    "two|3.00|lost.png",
    "05|24|Zero-led||-0.5|",
]
EARLY_ORDER_LINES = [
    "order_id|order_date|order_customer_id|order_status",
    "1|2024-01-31 23:59:59|7|PENDING",
    "1|2024-01-31 23:59:59|7|COMPLETE",
    "2|2024-02-29 00:00:00.0|007|COMPLETE",
    "2|2024-02-29 00:00:00.0|007|COMPLETE",
    "3|2024-09-08 00:30:00| 7|COMPLETE|extra",
    "4|2023-02-29 10:00:00||COMPLETE",
    r"5|2025-01-05 10:00:00|\N|complete",
    "6|2025-01-06 10:00:00|8|COMPLETE ",
    "7|2024-01-01T10:00:00|8|",
    "8|2024-01-01 24:00:00|8|😀",
    "8|2024-01-01 24:00:00|8|～",
    "9|2024-13-01 00:00:00|8",
    '"10"|01/02/2024, noon|a\\"b |COMPLETE',
    "#11|0999-01-01 00:00:00|８|COMPLETE",
    "-12|1582-10-10 12:00:00|9|" + "x" * 5000,
    "1234567890123456789|2024-01-01 00:00:00|9|COMPLETE",
    "|||COMPLETE",
    "COMPLETE",
    " ",
    "",
]
LATE_ORDER_LINES = [
    "01|2025-01-31 23:59:59|8|CANCELED",
    "3|2024-09-09",
    "5|2024-12-31 10:00:00|9|COMPLETE",
    f"{LARGE_ID}|2025-01-01 00:00:00|{LARGE_ID}|COMPLETE",
    "13|9999-12-31 23:59:59 and more|9|SHIPPED",
    "",
]
ITEM_LINES = [
    "1|1|1|2|19.98|9.99",
    "1|1|1|2|19.98|9.99",
    "2|1|2|1|12.25|12.5",
    "3|2|3|-1|-0.05|0.05|extra",
    "4|2|4|1|12,50|¥12.50",
    "5|3|5|０|-0.25|1e2",
    r"6|\N|99| 1|7.|.5",
    "007|+4||1|1.234|n/a",
    f"999999999999999999|4|1|999999999999999999|{MAX_AMOUNT}|{MAX_AMOUNT}0",
    "8|4|3",
    "9",
    "",
]
LOG_LINES = [
    "2024-01-01 u1 view /home",
    "2024-01-01 u1 view /home",
    " two  spaces ",
    'View view, "view"\ttab no\u00a0break',
    "café cafe\u0301 😀 ～ \ufeffmark",
    "",
]

ORDERS = [
    (1, datetime(2024, 1, 31, 23, 59, 59), 7, "COMPLETE"),
    (2, datetime(2024, 2, 29), 7, "COMPLETE"),
    (3, datetime(2024, 9, 8, 0, 30), None, "COMPLETE"),
    (4, None, 8, "COMPLETE"),
    (5, datetime(2025, 1, 1), 7, "complete"),
    (6, datetime(2025, 1, 6, 10), 9, None),
    (7, None, 8, None),
    (34441, datetime(2024, 1, 31), 10, "PENDING"),
    (34442, datetime(2024, 1, 31), 7, "COMPLETE"),
    (68883, datetime(2024, 12, 31, 23, 59, 59), 99, ""),
    (68884,),
    (0, datetime(1582, 10, 10), 11, " COMPLETE"),
    (LARGE_ID, datetime(2025, 1, 1), LARGE_ID, "COMPLETE"),
]
# Order id, product id, quantity, subtotal and unit price.
ITEMS = [
    (1, 1, 2, Decimal("19.98"), Decimal("9.99")),
    (1, 1, 1, Decimal("10.00"), Decimal("9.99")),
    (1, 2, -1, Decimal("-12.50"), Decimal("12.50")),
    (2, 1, 0, Decimal("0.00"), Decimal("9.99")),
    (2, 3, 5, None, Decimal("1.00")),
    (3, 4, None, Decimal("3.00"), Decimal("3.00")),
    (4, None, 1, Decimal("4.00"), None),
    (5, 1, 2147483647, MAX_AMOUNT, MAX_AMOUNT),
    (5, 99, 1, MAX_AMOUNT, MAX_AMOUNT),
    (6, 5, 6, None, None),
    (0, 6, 3, Decimal("-3.00"), Decimal("-1.00")),
    (None, 2, 1, Decimal("12.50"), Decimal("12.50")),
    (404, 2, 1, Decimal("12.50"), Decimal("12.50")),
    (LARGE_ID, LARGE_ID, 1, Decimal("4.00"), Decimal("4.00")),
    (None,),
    *(
        (order, product, 1, Decimal(1))
        for order in range(100, 105)
        for product in (1, 2, 10, LARGE_ID)
    ),
]

EDGE_CASE_TABLES = {
    "catalog_files": [
        *_make_line_rows("departments", "part-0", lines=DEPARTMENT_LINES),
        *_make_line_rows("categories", "part-0", lines=CATEGORY_LINES),
        *_make_line_rows("products", "part-0", lines=PRODUCT_LINES),
        *_make_line_rows("products", "part 1+2%.txt", lines=PRODUCT_LINES[:1]),
        *_make_line_rows("suppliers", "part-0", lines=["1|Acme", "1|Acme Ltd"]),
    ],
    "order_files": [
        *_make_line_rows("orders-02.txt", lines=LATE_ORDER_LINES),
        *_make_line_rows("orders-01.txt", lines=EARLY_ORDER_LINES),
    ],
    "order_item_files": [
        *_make_line_rows("items-01.txt", lines=ITEM_LINES),
        *_make_line_rows("items-02.txt", lines=ITEM_LINES[-4:] * 10),
        *_make_line_rows("items-03.txt", lines=[""]),
    ],
    "user_logs": [
        *_make_line_rows("log-1", lines=LOG_LINES),
        *_make_line_rows("log-2", lines=LOG_LINES[1:3]),
    ],
    "db_departments": [
        (2, "Garden"),
        (10, "Garden"),
        (11, None),
        (12, ""),
        (LARGE_ID, " 玩具 "),
    ],
    "db_categories": [
        (20, 2, "Tools"),
        (21, 10),
        (22, 99, "Lost"),
        (23, None, "Tools"),
        (24, 11),
    ],
    "db_products": [
        (1, 20, "Spade"),
        (2, 21),
        (3, 22),
        (4, 77),
        (5, 20),
        (6,),
        (7, 24),
        (10, 20),
    ],
    "db_customers": [
        (7, " Ann\n"),
        (8, None),
        (9, ""),
        (10, "Bo"),
        (12, "Never ordered"),
    ],
    "db_orders": ORDERS,
    "db_order_items": [(item_id, *item) for item_id, item in enumerate(ITEMS)],
    "students": [
        ("甲", "男", 20),
        ("甲", "男", 20),
        ("乙", "男", 19),
        (None, "男", 999),
        ("", "男", None),
        ("丙", "女", 18),
        ("丁", "男 ", 30),
        ("戊", None, 17),
        ("己", "M", -1),
    ],
    "documents": [(1, "a\r\n\nb\n"), (2, ""), (3, None), (4, "same\nsame")],
}
