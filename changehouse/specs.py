"""Entity specifications: how each captured table is sent and how the warehouse names it.

A spec lists the row-image fields as they arrive on the wire (name, JSON type and
encoding) and the warehouse column each becomes.  Every operator is driven by a
spec, so customers, products and order lines share one code path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Name of the captured operational database and the connector's topic prefix;
# change topics are "<prefix>.<database>.<table>".
DATABASE = "commerce_db"
TOPIC_PREFIX = "sales"

# Encodings of image fields on the wire.
PLAIN = "plain"  # value used as sent
DECIMAL = "decimal"  # base64 of a big-endian two's-complement unscaled integer
EPOCH_DAYS = "epoch_days"  # days since 1970-01-01
LOCAL_MILLIS = "local_millis"  # source wall clock written as epoch milliseconds


@dataclass(frozen=True)
class Attr:
    wire: str
    name: str
    wire_type: T.DataType
    encoding: str = PLAIN
    in_dimension: bool = True


@dataclass(frozen=True)
class Entity:
    table: str
    attrs: tuple[Attr, ...]
    key_wire: str = "ID"
    dimension: str | None = None
    alternate_key: str | None = None
    surrogate_key: str | None = None
    scale: int = 2
    source_tz: str = "UTC"

    @property
    def topic(self) -> str:
        return f"{TOPIC_PREFIX}.{DATABASE}.{self.table}"

    def row_type(self) -> T.StructType:
        """The declared type of a before or after image."""
        fields = [T.StructField(self.key_wire, T.LongType())]
        fields += [T.StructField(a.wire, a.wire_type) for a in self.attrs]
        return T.StructType(fields)

    def attr(self, name: str) -> Attr:
        for a in self.attrs:
            if a.name == name or a.wire == name:
                return a
        raise KeyError(name)

    @property
    def dimension_attrs(self) -> tuple[Attr, ...]:
        return tuple(a for a in self.attrs if a.in_dimension)


_S = T.StringType()

CUSTOMERS = Entity(
    table="customers",
    attrs=(
        Attr("FirstName", "first_name", _S),
        Attr("MiddleName", "middle_name", _S),
        Attr("LastName", "last_name", _S),
        Attr("Email", "email", _S),
        Attr("AddressLine1", "address_line_1", _S),
        Attr("AddressLine2", "address_line_2", _S),
        Attr("PhoneNumber", "phone_number", _S),
        Attr("Gender", "gender", _S),
        Attr("DateOfBirth", "dob", T.IntegerType(), EPOCH_DAYS),
    ),
    dimension="dim_customer",
    alternate_key="customer_alternate_key",
    surrogate_key="customer_key",
)

PRODUCTS = Entity(
    table="products",
    attrs=(
        Attr("ProductName", "product_name", _S),
        Attr("Description", "description", _S),
        Attr("Price", "price", _S, DECIMAL),
        Attr("QuantityInStock", "quantity_in_stock", T.LongType()),
        Attr("SKUCode", "sku_code", _S, in_dimension=False),
    ),
    dimension="dim_product",
    alternate_key="product_alternate_key",
    surrogate_key="product_key",
)

ORDER_ITEMS = Entity(
    table="order_items",
    attrs=(
        Attr("OrderID", "order_id", T.LongType()),
        Attr("CustomerID", "customer_id", T.LongType()),
        Attr("ProductID", "product_id", T.LongType()),
        Attr("Quantity", "quantity", T.IntegerType()),
        Attr("UnitPrice", "unit_price", _S, DECIMAL),
        Attr("Status", "status", _S),
        Attr("OrderedAt", "ordered_at_utc", T.LongType(), LOCAL_MILLIS),
    ),
    dimension="order_line_history",
    alternate_key="order_item_id",
    surrogate_key="order_line_key",
    source_tz="Asia/Ho_Chi_Minh",
)

ENTITIES = (CUSTOMERS, PRODUCTS, ORDER_ITEMS)
BY_TABLE = {e.table: e for e in ENTITIES}


def union_row_type(entities: tuple[Entity, ...]) -> T.StructType:
    """One image type covering several entities, so one parse serves all topics."""
    fields: dict[str, T.StructField] = {}
    for entity in entities:
        for f in entity.row_type().fields:
            prior = fields.get(f.name)
            if prior is not None and prior.dataType != f.dataType:
                raise ValueError(f"field {f.name} has two wire types")
            fields[f.name] = f
    return T.StructType(list(fields.values()))
