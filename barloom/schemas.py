"""Schemas for the raw and stored tables, and investor class labels."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
PERCENT = DecimalType(20, 5)

BAR_KEY = ("code", "date")
PRICES = ("open", "high", "low", "close")
OHLCV = (*PRICES, "volume")

# Maps each investor class's column name to the labels the exchange uses for it.
INVESTOR_LABELS = {
    "kt": ("금융투자",),  # brokers
    "bh": ("보험",),  # insurers
    "ts": ("투신",),  # investment trusts
    "sm": ("사모",),  # private funds
    "bk": ("은행",),  # banks
    "ek": ("기타금융",),  # other finance
    "yk": ("연기금 등", "연기금등"),  # pensions
    "eb": ("기타법인",),  # corporates
    "pe": ("개인",),  # retail
    "fr": ("외국인",),  # foreign
    "ef": ("기타외국인",),  # other foreign
    "tot": ("전체",),  # all classes
}
INVESTOR_CLASSES = tuple(name for name in INVESTOR_LABELS if name != "tot")


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


COMPANY_INFO = schema_of(code=TEXT, name=TEXT, market=TEXT, last_update=DATE)
DAILY_PRICE = schema_of(code=TEXT, date=DATE, **dict.fromkeys(OHLCV, LONG), chg=PERCENT)
DAILY_AGENT = schema_of(code=TEXT, date=DATE, **dict.fromkeys(INVESTOR_LABELS, LONG))
CLOSES = schema_of(code=TEXT, date=DATE, close=DOUBLE, adj_close=DOUBLE)

INPUT_TABLES = {
    "company_info": COMPANY_INFO,
    "daily_price": DAILY_PRICE,
    "daily_agent": DAILY_AGENT,
    "price_feed": schema_of(
        feed_id=LONG,
        fetched_at=TIME,
        provider=TEXT,
        code=TEXT,
        date=DATE,
        **dict.fromkeys(OHLCV, LONG),
        traded_value=LONG,
        chg=DOUBLE,
    ),
    "investor_trades": schema_of(
        fetch_id=LONG,
        code=TEXT,
        date=DATE,
        investor=TEXT,
        sell=LONG,
        buy=LONG,
        net=LONG,
    ),
    "market_caps": schema_of(code=TEXT, date=DATE, market_cap=LONG),
    "listings": schema_of(
        listing_id=LONG,
        date=DATE,
        code=TEXT,
        market=TEXT,
        name=TEXT,
        sector=TEXT,
        industry=TEXT,
    ),
    "watchlists": schema_of(list_id=LONG, code=TEXT),
    "world_price": CLOSES,
    "index_price": CLOSES,
    "quote_pages": schema_of(fetch_id=LONG, code=TEXT, page=INT, url=TEXT, html=TEXT),
    "provider_files": schema_of(file_id=LONG, kind=TEXT, code=TEXT, body=TEXT),
}
