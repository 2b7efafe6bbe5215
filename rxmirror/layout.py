"""The record layout, from which every schema and projection is derived."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rxmirror.functions.text import address_with_country

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
TIME = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A field of the flat record and its source path in the portal's nested item.

    The raw value is read from ``raw_name`` (by default ``json_name``) in the item, or in its
    nested object ``parent``. A field with ``derive`` is computed from the other columns instead.
    """

    json_name: str
    stored_type: DataType = TEXT
    parent: str | None = None
    raw_name: str | None = None
    derive: Callable[[Mapping[str, Column]], Column] | None = None

    @property
    def column(self) -> str:
        return self.json_name.lower()

    @property
    def raw_path(self) -> tuple[str, ...]:
        leaf = self.raw_name or self.json_name
        return (self.parent, leaf) if self.parent else (leaf,)

    @property
    def is_number(self) -> bool:
        return self.stored_type in (INT, BIGINT)

    @property
    def is_time(self) -> bool:
        return self.stored_type == TIME


@dataclass(frozen=True)
class RecordLayout:
    """A record's fields, primary key column and version timestamp column."""

    fields: tuple[Field, ...]
    key: str
    version: str

    def __getitem__(self, column: str) -> Field:
        return {field.column: field for field in self.fields}[column]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def content_columns(self) -> list[str]:
        """All columns except the key and the version."""
        return [
            column for column in self.columns if column not in (self.key, self.version)
        ]

    @property
    def raw_fields(self) -> list[Field]:
        return [field for field in self.fields if field.derive is None]

    @property
    def parents(self) -> list[str]:
        """JSON names of the item's nested objects."""
        return list(
            dict.fromkeys(field.parent for field in self.fields if field.parent)
        )

    def only(self, *columns: str) -> "RecordLayout":
        """Return the layout pruned to ``columns``, so that a parser can skip the other fields."""
        return replace(self, fields=tuple(self[column] for column in columns))

    @property
    def stored_schema(self) -> StructType:
        """Schema of a typed record as stored in tables."""
        return StructType(
            [StructField(field.column, field.stored_type) for field in self.fields]
        )

    @property
    def message_schema(self) -> StructType:
        """Schema of a flat record in a message: JSON field names, all typed as strings."""
        return StructType([StructField(field.json_name, TEXT) for field in self.fields])

    def item_schema(self, rename: Callable[[str], str] = str) -> StructType:
        """Return the schema of a raw item, with every leaf typed as a string.

        Top-level scalar fields come first, then nested objects, then top-level timestamps.
        """

        def to_string_fields(fields):
            return [StructField(rename(field.raw_path[-1]), TEXT) for field in fields]

        def get_child_fields(parent):
            return [field for field in self.raw_fields if field.parent == parent]

        return StructType(
            to_string_fields(
                field for field in get_child_fields(None) if not field.is_time
            )
            + [
                StructField(
                    rename(p), StructType(to_string_fields(get_child_fields(p)))
                )
                for p in self.parents
            ]
            + to_string_fields(
                field for field in get_child_fields(None) if field.is_time
            )
        )


def _manufacturer_address(record: Mapping[str, Column]) -> Column:
    return address_with_country(record["diachisanxuat"], record["nuocsanxuat"])


# Layout of a drug registration, using the portal's field names in table column order.
DRUG_RECORD = RecordLayout(
    fields=(
        Field("idThuoc", BIGINT, raw_name="id"),  # drug id
        Field("phanLoaiThuocEnum", INT),  # drug class
        Field("tenCongTyDangKy", parent="congTyDangKy"),  # registrant's name
        Field("diaChiDangKy", parent="congTyDangKy"),  # registrant's address
        Field("nuocDangKy", parent="congTyDangKy"),  # registrant's country
        Field("congTyDangKyId", BIGINT),  # registrant's company id
        Field("tenCongTySanXuat", parent="congTySanXuat"),  # manufacturer's name
        Field("diaChiSanXuat", parent="congTySanXuat"),  # manufacturer's address
        Field("nuocSanXuat", parent="congTySanXuat"),  # manufacturer's country
        Field("congTySanXuatId", BIGINT),  # manufacturer's company id
        Field("fullAddress", derive=_manufacturer_address),
        Field("soDangKy"),  # registration number
        Field("soDangKyCu"),  # former registration number
        Field("tenThuoc"),  # drug name
        Field("dotCap", parent="thongTinDangKyThuoc"),  # issuing session
        Field("ngayCapSoDangKy", TIME, parent="thongTinDangKyThuoc"),  # issue date
        Field("ngayHetHanSoDangKy", TIME, parent="thongTinDangKyThuoc"),  # expiry date
        Field("ngayGiaHanSoDangKy", TIME, parent="thongTinDangKyThuoc"),  # renewal date
        Field("soQuyetDinh", parent="thongTinDangKyThuoc"),  # decision number
        Field(  # URL of the withdrawal letter
            "thongTinRutSoDangKy",
            parent="thongTinRutSoDangKy",
            raw_name="urlCongVanRutSoDangKy",
        ),
        Field("dangBaoChe", parent="thongTinThuocCoBan"),  # dosage form
        Field("dongGoi", parent="thongTinThuocCoBan"),  # packaging
        Field("hamLuong", parent="thongTinThuocCoBan"),  # strengths
        Field("hoatChatChinh", parent="thongTinThuocCoBan"),  # active ingredients
        Field("tieuChuan", parent="thongTinThuocCoBan"),  # quality standard
        Field(
            "tieuChuanId", parent="thongTinThuocCoBan"
        ),  # quality standard code, kept as a string
        Field("tuoiTho", parent="thongTinThuocCoBan"),  # shelf life
        Field("creationTime", TIME),
        Field("lastModificationTime", TIME),
    ),
    key="sodangky",
    version="lastmodificationtime",
)
