"""Business constants used across the jobs.

Attribute names and values are the shop's own (Russian) texts; they have to
match the feed exactly.  Numeric codes are the billing outcome codes and the
special master-data ids the billing rules refer to.
"""

# Order attribute names as they arrive in the feed.
SITE_ATTR = "Сайт"
CANCELLED_ATTR = "Отменен"
CONTACT_EMAIL_ATTR = "Контактный Email"
ACCOUNT_EMAIL_ATTR = "EMail"
BUYER_EMAIL_ATTR = "EMail покупателя"
INN_ATTR = "ИНН"
KPP_ATTR = "КПП"
PAYMENT_ID_ATTR = "Метод оплаты ИД"
PAYMENT_ATTR = "Метод оплаты"
DELIVERY_ATTR = "Способ доставки"
COMPANY_ATTR = "Название компании"
QUICK_ATTR = "Быстрый заказ"
# The comment attribute has two spellings; the first one wins.
COMMENT_ATTRS = ("Комментарии покупателя", "Комментарий покупателя")
CONTACT_PERSON_ATTR = "Контактное лицо"
PHONE_ATTR = "Контактный телефон"
POSTCODE_ATTR = "Индекс"
LOCATION_ATTR = "Местоположение"
ADDRESS_ATTR = "Адрес доставки"
LEGAL_ADDRESS_ATTR = "Юридический адрес"

# Line attribute names.
SKU_CODE_ATTR = "СвойствоКорзины#SKU_CODE"
SKU_NAME_ATTR = "СвойствоКорзины#SKU_NAME"
TIME_QNT_ATTR = "СвойствоКорзины#TIME_QNT"

# The site value of this shop, and the account email the shop fills in itself.
SHOP_SITE = "ar"
PLACEHOLDER_EMAIL = "shop@shop.test"

# Payment method ids and names: 22 cash, 24 bank transfer, 25 online fiscal.
CASH_PAYMENT_ID = "22"
BANK_PAYMENT_ID = "24"
FISCAL_PAYMENT_ID = "25"
SLIP_PAYMENT = "Квитанция"

# Delivery modes.
PICKUP_DELIVERY = "Самовывоз"
COURIER_SERVICE = "Курьерская служба"
# Delivery modes for which a company customer gets a message.
COMPANY_MESSAGE_DELIVERIES = (
    "Самовывоз", "Курьерская служба", "Деловые Линии", "ПЭК", "Байкал Сервис", "ТК КИТ",
)

# Outcome codes that mean an invoice was created; all but 1 are partial.
CREATED_CODES = (1, 2, 6, 7, 10, 11, 13, 15)
PARTIAL_CODES = (2, 6, 7, 10, 11, 13, 15)
WITHHELD_BASE = 100

# Special ids.
RETAIL_FIRM = 223719
ROBOT_MANAGER = 41
DUTY_FIRM = -1
DUTY_MANAGERS = (38, 89, 12)
SINGLE_VENDOR = 30049
SLOW_FAMILY = 110021
ROBOT_USER = 1

# Firm statuses.
DEALER_STATUS = 3
MASTER_STATUS = 10
VAT_EXEMPT_STATUS = 12

# Units.
PIECE_UNIT = 796
METRE_UNIT = 6

# Warehouses.
BILLING_WAREHOUSES = (2, 5, 14)
POOLED_WAREHOUSE = 2
SINGLE_LOT_WAREHOUSE = 5
STAFF_WAREHOUSE = 49

# Invoice numbering: (manager * 100 + year - 1996) * 10000 + serial.
INVOICE_YEAR_OFFSET = 1996
INVOICE_SERIAL_SPAN = 10000

# Default VAT rate in percent.
DEFAULT_VAT = 18

# Minimum cable cut drawn from a coil, in metres.
MIN_CUT = 100

# Reservation hold, in days.
HOLD_DAYS = 10
