"""Canonical table contracts, business keys and the fixed vocabularies of the store.

Everything here is plan-time metadata: small Python values that decide which columns a
plan reads, how header cells map to canonical fields and which text values count as a
successful payment.  None of it grows with the data.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TableContract:
    """Required and optional fields of one canonical table with their header aliases."""

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    aliases: dict[str, tuple[str, ...]]
    generated: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        return self.required + self.optional

    def names_of(self, field: str) -> tuple[str, ...]:
        """The field's own name followed by its aliases."""
        return (field, *self.aliases.get(field, ()))


# Header aliases recognised for each canonical field (the field name itself always matches).
TABLES: dict[str, TableContract] = {
    "user_info": TableContract(
        "user_info",
        required=("user_id",),
        optional=("user_name", "phone", "email", "register_time", "age"),
        aliases={
            "user_id": ("用户id", "用户编号", "会员id", "member_id"),
            "user_name": ("用户名", "用户名称", "昵称", "姓名"),
            "phone": ("手机号", "手机号码", "电话"),
            "email": ("邮箱", "电子邮箱"),
            "register_time": ("注册时间", "注册日期"),
            "age": ("年龄", "用户年龄"),
        },
    ),
    "product_info": TableContract(
        "product_info",
        required=("product_id", "product_name"),
        optional=("category", "brand", "price", "stock"),
        aliases={
            "product_id": ("商品id", "商品编号", "sku", "sku_id"),
            "product_name": ("商品名称", "产品名称", "商品名"),
            "category": ("品类", "分类", "商品分类"),
            "brand": ("品牌",),
            "price": ("价格", "商品价格", "单价"),
            "stock": ("库存", "库存数量"),
        },
        generated=("is_outlier",),
    ),
    "order_info": TableContract(
        "order_info",
        required=("order_id", "user_id", "order_time"),
        optional=("channel", "order_status", "order_amount"),
        aliases={
            "order_id": ("订单编号", "订单id", "订单号"),
            "user_id": ("用户id", "用户编号", "会员id"),
            "order_time": ("下单时间", "订单时间", "创建时间"),
            "channel": ("渠道", "来源渠道", "下单渠道"),
            "order_status": ("订单状态", "状态"),
            "order_amount": ("订单金额", "订单总额", "总金额"),
        },
        generated=("is_outlier",),
    ),
    "order_item": TableContract(
        "order_item",
        required=("order_id", "product_id", "quantity"),
        optional=("unit_price", "item_amount"),
        aliases={
            "order_id": ("订单编号", "订单id", "订单号"),
            "product_id": ("商品id", "商品编号", "sku", "sku_id"),
            "quantity": ("数量", "购买数量", "商品数量"),
            "unit_price": ("单价", "商品单价"),
            "item_amount": ("明细金额", "小计", "商品金额"),
        },
        generated=("is_outlier",),
    ),
    "payment_info": TableContract(
        "payment_info",
        required=("order_id", "paid_at", "payment_amount"),
        optional=(
            "payment_id", "payment_method", "payment_status",
            "coupon_discount", "promotion_discount", "shipping_fee",
        ),
        aliases={
            "order_id": ("订单编号", "订单id", "订单号"),
            "paid_at": ("支付时间", "付款时间", "支付日期"),
            "payment_amount": ("支付金额", "付款金额", "实付金额"),
            "payment_id": ("支付id", "支付编号", "交易号"),
            "payment_method": ("支付方式", "付款方式"),
            "payment_status": ("支付状态", "付款状态"),
            "coupon_discount": ("优惠券折扣",),
            "promotion_discount": ("促销折扣",),
            "shipping_fee": ("运费",),
        },
        generated=("is_outlier",),
    ),
    "refund_info": TableContract(
        "refund_info",
        required=("order_id", "refund_amount", "refunded_at"),
        optional=("refund_id", "refund_reason", "refund_status", "refund_quantity"),
        aliases={
            "order_id": ("订单编号", "订单id", "订单号"),
            "refund_amount": ("退款金额", "退货金额"),
            "refunded_at": ("退款时间", "退货时间"),
            "refund_id": ("退款id", "退款编号"),
            "refund_reason": ("退款原因", "退货原因"),
            "refund_status": ("退款状态", "退货状态"),
            "refund_quantity": ("退款件数",),
        },
        generated=("is_outlier",),
    ),
    "traffic_visit": TableContract(
        "traffic_visit",
        required=("visit_id", "visited_at"),
        optional=("user_id", "channel", "page_url", "device_id"),
        aliases={
            "visit_id": ("访问id", "会话id", "session_id"),
            "visited_at": ("访问时间", "到访时间"),
            "user_id": ("用户id", "用户编号"),
            "channel": ("渠道", "来源渠道"),
            "page_url": ("页面地址", "url", "页面url"),
            "device_id": ("设备id",),
        },
    ),
    "behavior_info": TableContract(
        "behavior_info",
        required=("event_id", "event_type", "occurred_at"),
        optional=("user_id", "product_id", "visit_id"),
        aliases={
            "event_id": ("行为id", "事件id", "event_id"),
            "event_type": ("行为类型", "事件类型", "动作类型"),
            "occurred_at": ("行为时间", "事件时间", "发生时间"),
            "user_id": ("用户id", "用户编号"),
            "product_id": ("商品id", "商品编号", "sku"),
            "visit_id": ("访问id", "会话id", "session_id"),
        },
    ),
    "ads_info": TableContract(
        "ads_info",
        required=("ad_id", "ad_date"),
        optional=("campaign_id", "channel", "impressions", "clicks", "cost"),
        aliases={
            "ad_id": ("广告id", "广告编号", "创意id"),
            "ad_date": ("广告日期", "投放日期", "日期"),
            "campaign_id": ("计划id", "广告计划id", "campaign_id"),
            "channel": ("渠道", "投放渠道"),
            "impressions": ("曝光量", "展示量", "impression"),
            "clicks": ("点击量", "点击次数", "click"),
            "cost": ("花费", "广告花费", "消耗"),
        },
        generated=("is_outlier",),
    ),
    "ad_attribution": TableContract(
        "ad_attribution",
        required=("order_id", "ad_id", "attributed_at"),
        optional=("user_id", "attribution_amount", "attribution_type"),
        aliases={
            "order_id": ("订单编号", "订单id", "订单号"),
            "ad_id": ("广告id", "广告编号", "创意id"),
            "attributed_at": ("归因时间", "转化时间"),
            "user_id": ("用户id", "用户编号"),
            "attribution_amount": ("归因金额", "转化金额"),
            "attribution_type": ("归因类型",),
        },
        generated=("is_outlier",),
    ),
    "behavior_funnel": TableContract(
        "behavior_funnel",
        required=("total_pages_visited",),
        optional=(
            "new_user", "age", "sex", "market", "device", "operative_system", "source",
            "home_page", "listing_page", "product_page", "payment_page", "confirmation_page",
        ),
        aliases={
            "new_user": ("新用户",),
            "age": ("年龄",),
            "sex": ("性别",),
            "market": ("市场",),
            "device": ("设备",),
            "operative_system": ("操作系统",),
            "source": ("来源", "渠道"),
            "total_pages_visited": ("总访问页数",),
            "home_page": ("首页",),
            "listing_page": ("列表页",),
            "product_page": ("商品页",),
            "payment_page": ("支付页",),
            "confirmation_page": ("确认页",),
        },
    ),
}

# The ten stored fact/dimension tables (behavior_funnel is imported separately, never keyed).
STORED_TABLES: tuple[str, ...] = (
    "user_info", "product_info", "order_info", "order_item", "payment_info",
    "refund_info", "traffic_visit", "behavior_info", "ads_info", "ad_attribution",
)

# Business keys used for deduplication and cross-batch checks.
BUSINESS_KEYS: dict[str, tuple[str, ...]] = {
    "user_info": ("user_id",),
    "product_info": ("product_id",),
    "order_info": ("order_id",),
    "order_item": ("order_id", "product_id"),
    "traffic_visit": ("visit_id",),
    "behavior_info": ("event_id",),
    "ads_info": ("ad_id", "ad_date"),
    "ad_attribution": ("order_id", "ad_id", "attributed_at"),
}

# Tables whose rows carry an optional id plus a natural key; either one identifies a row.
DUAL_KEYS: dict[str, tuple[str, tuple[str, ...]]] = {
    "payment_info": ("payment_id", ("order_id", "paid_at", "payment_amount")),
    "refund_info": ("refund_id", ("order_id", "refunded_at", "refund_amount")),
}

# Event-time column of each timed table.
TIME_COLUMNS: dict[str, str] = {
    "order_info": "order_time",
    "payment_info": "paid_at",
    "refund_info": "refunded_at",
    "traffic_visit": "visited_at",
    "behavior_info": "occurred_at",
    "ads_info": "ad_date",
    "ad_attribution": "attributed_at",
}

DATE_COLUMNS = frozenset({
    "register_time", "order_time", "paid_at", "refunded_at",
    "visited_at", "occurred_at", "ad_date", "attributed_at",
})

MONEY_COLUMNS = frozenset({
    "price", "order_amount", "unit_price", "item_amount", "payment_amount",
    "coupon_discount", "promotion_discount", "shipping_fee", "refund_amount",
    "cost", "attribution_amount",
})

# Money columns per stored table, in the order they appear in the table.
MONEY_COLUMNS_BY_TABLE: dict[str, tuple[str, ...]] = {
    "product_info": ("price",),
    "order_info": ("order_amount",),
    "order_item": ("unit_price", "item_amount"),
    "payment_info": ("payment_amount", "coupon_discount", "promotion_discount", "shipping_fee"),
    "refund_info": ("refund_amount",),
    "ads_info": ("cost",),
    "ad_attribution": ("attribution_amount",),
}

INTEGER_COLUMNS = frozenset({
    "age", "stock", "quantity", "refund_quantity", "impressions", "clicks", "new_user",
    "market", "total_pages_visited", "home_page", "listing_page", "product_page",
    "payment_page", "confirmation_page",
})

MONEY_MAX = "9999999999999999.99"
INT_MAX = 2_147_483_647
LONG_MAX = 9_223_372_036_854_775_807

# Inclusive (minimum, maximum) of integer columns checked on import (age has its own rule).
INTEGER_LIMITS: dict[str, tuple[int, int]] = {
    "stock": (0, INT_MAX),
    "quantity": (1, INT_MAX),
    "refund_quantity": (1, INT_MAX),
    "impressions": (0, LONG_MAX),
    "clicks": (0, LONG_MAX),
    "new_user": (0, 1),
    "market": (0, INT_MAX),
    "total_pages_visited": (0, INT_MAX),
    "home_page": (0, INT_MAX),
    "listing_page": (0, INT_MAX),
    "product_page": (0, INT_MAX),
    "payment_page": (0, INT_MAX),
    "confirmation_page": (0, INT_MAX),
}

def column_type(name: str) -> str:
    """SQL type of a canonical column."""
    if name in MONEY_COLUMNS:
        return "decimal(18,2)"
    if name in DATE_COLUMNS:
        return "timestamp_ntz"
    if name in INTEGER_COLUMNS:
        return "bigint" if name in ("impressions", "clicks") else "int"
    return "string"


# Maximum characters of text fields; any other text field allows 64.
TEXT_LIMITS: dict[str, int] = {
    "user_name": 255, "email": 255, "product_name": 255,
    "refund_reason": 255, "page_url": 2048,
    "category": 128, "brand": 128,
}
DEFAULT_TEXT_LIMIT = 64

# Payment and refund status vocabularies (compared after trim + case fold).
PAYMENT_SUCCESS = ("success", "paid", "支付成功", "已支付")
PAYMENT_FAILURE = (
    "failed", "failure", "unpaid", "cancelled", "canceled", "支付失败", "未支付", "已取消", "取消",
)
REFUND_SUCCESS = ("success", "refunded", "退款成功", "已退款")

# The six channels that traffic and ad metrics report on, in reporting order.
REPORT_CHANNELS = ("自然搜索", "推荐", "付费投放", "直播", "短视频", "活动流量")

# Import-time channel standardisation: trimmed, lower-cased value -> canonical channel.
IMPORT_CHANNEL_ALIASES: dict[str, str] = {
    "自然搜索": "自然搜索",
    "seo": "自然搜索",
    "搜索引擎": "自然搜索",
    "广告投放": "付费广告",
    "付费广告": "付费广告",
    "sem": "付费广告",
    "社交媒体": "社交媒体",
    "social": "社交媒体",
    "直接访问": "直接访问",
    "direct": "直接访问",
}
UNKNOWN_CHANNEL = "未知"

# Behaviour events that mean "added to cart".
CART_EVENTS = ("add_to_cart", "加购")

# Attribution types the ROI metrics place; blank counts as direct.
ATTRIBUTION_TYPES = ("direct", "indirect")

# Funnel page stages in funnel order.
FUNNEL_STAGES = ("home_page", "listing_page", "product_page", "payment_page", "confirmation_page")

# Header names of product sales snapshots, matched exactly; the last present alias wins.
SNAPSHOT_ALIASES: dict[str, tuple[str, ...]] = {
    "title": ("title", "商品标题", "商品名称"),
    "price": ("price", "价格", "售价"),
    "sale_count": ("sale_count", "销量", "销售量"),
    "store": ("店名", "store", "店铺", "店铺名"),
}

MISSING_LABEL = "<missing>"

# Default analysis period and daily-series range of the reports.
PERIOD_START, PERIOD_END = "2026-03-01", "2026-04-01"
SERIES_START, SERIES_END = "2025-01-01", "2026-07-01"


@dataclass(frozen=True)
class MetricConfig:
    """Thresholds and day windows of the metric layer."""

    history_days: int = 365
    attribution_lookahead_days: int = 7
    lookback_days: int = 7
    mild_change: float = 0.05
    significant_change: float = 0.15
    severe_change: float = 0.30
    iqr_multiplier: float = 1.5
    sigma_multiplier: float = 3.0
    min_series_points: int = 8
    low_cart_rate: float = 0.05
    low_direct_roi: float = 1.0
    max_file_mb: int = 100
    adhoc_max_rows: int = 1000

    def __post_init__(self) -> None:
        if not 0 <= self.mild_change <= self.significant_change <= self.severe_change:
            raise ValueError("change thresholds must be ordered")
        if self.history_days < 0 or self.lookback_days < 0:
            raise ValueError("day windows must not be negative")
        if self.min_series_points < 1:
            raise ValueError("min_series_points must be positive")

    @classmethod
    def from_mapping(cls, values: dict[str, object]) -> "MetricConfig":
        """Build a config from key/value rows, ignoring unknown keys."""
        known = {f for f in cls.__dataclass_fields__}
        kwargs = {}
        for key, value in values.items():
            if key in known:
                kind = type(getattr(cls(), key))
                kwargs[key] = kind(value)
        return cls(**kwargs)
