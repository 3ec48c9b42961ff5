"""The shop's legacy table layout: column types and the rules it declares.

Everything that knows the layout lives here, as data: the schema of each
table, its key, its required, unique and foreign-key columns, its value
checks, text-length limits and column defaults. Rule engines, profilers and
migrations read these specs instead of hard-coding column names.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)
KEY = T.LongType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


#: Legacy layout, one schema per table, columns in table order.
LEGACY_SCHEMAS: dict[str, T.StructType] = {
    "status_pedido": _schema(("id_status", KEY), ("descricao", T.StringType())),
    "categoria": _schema(("cat_id", KEY), ("cat_nome", T.StringType()), ("cat_pai", KEY)),
    "cupom_desconto": _schema(
        ("id_cupom", KEY), ("codigo", T.StringType()), ("percentual", PERCENT),
        ("valor_fixo", MONEY), ("dt_validade", T.DateType()), ("ativo", T.BooleanType())),
    "tb_cliente": _schema(
        ("id_cliente", KEY), ("nome", T.StringType()), ("email", T.StringType()),
        ("cpf", T.StringType()), ("telefone", T.StringType()),
        ("dt_cadastro", T.TimestampNTZType()), ("status", T.StringType())),
    "endereco_cliente": _schema(
        ("id_endereco", KEY), ("cliente_id", KEY), ("logradouro", T.StringType()),
        ("numero", T.StringType()), ("complemento", T.StringType()), ("bairro", T.StringType()),
        ("cidade", T.StringType()), ("uf", T.StringType()), ("cep", T.StringType()),
        ("principal", T.BooleanType())),
    "produto": _schema(
        ("id_produto", KEY), ("sku", T.StringType()), ("nome_produto", T.StringType()),
        ("descricao", T.StringType()), ("categoria_id", KEY), ("fornecedor_id", KEY),
        ("preco_custo", MONEY), ("preco_venda", MONEY), ("ativo", T.BooleanType()),
        ("dt_cadastro", T.TimestampNTZType())),
    "estoque_produto": _schema(
        ("produto_id", KEY), ("deposito_id", KEY), ("qtd_disponivel", T.IntegerType()),
        ("qtd_reservada", T.IntegerType())),
    "pedido": _schema(
        ("id_pedido", KEY), ("cliente_id", KEY), ("endereco_entrega_id", KEY), ("status_id", KEY),
        ("dt_pedido", T.TimestampNTZType()), ("valor_frete", MONEY), ("valor_desconto", MONEY),
        ("obs", T.StringType())),
    "item_pedido": _schema(
        ("id_item", KEY), ("pedido_id", KEY), ("produto_id", KEY), ("quantidade", T.IntegerType()),
        ("preco_unitario", MONEY)),
    "pagamento": _schema(
        ("id_pagamento", KEY), ("pedido_id", KEY), ("forma_id", KEY), ("valor", MONEY),
        ("dt_pagamento", T.TimestampNTZType()), ("aprovado", T.BooleanType()),
        ("parcelas", T.IntegerType())),
    "avaliacao_produto": _schema(
        ("id_avaliacao", KEY), ("produto_id", KEY), ("cliente_id", KEY), ("nota", T.ShortType()),
        ("comentario", T.StringType()), ("dt_avaliacao", T.TimestampNTZType())),
    "pedido_cupom": _schema(("pedido_id", KEY), ("cupom_id", KEY)),
    "fornecedor": _schema(
        ("id_fornecedor", KEY), ("razao_social", T.StringType()), ("cnpj", T.StringType()),
        ("email_contato", T.StringType()), ("telefone", T.StringType())),
    "deposito": _schema(("id_deposito", KEY), ("nome", T.StringType()), ("cidade", T.StringType()), ("uf", T.StringType())),
    "forma_pagamento": _schema(("id_forma", KEY), ("descricao", T.StringType())),
}

#: The tables that hold the business, parents before children.
TABLES: tuple[str, ...] = (
    "status_pedido", "categoria", "cupom_desconto", "tb_cliente", "endereco_cliente", "produto",
    "estoque_produto", "pedido", "item_pedido", "pagamento", "avaliacao_produto", "pedido_cupom",
)

#: Suppliers, warehouses and payment methods, which other tables name by id.
NAME_TABLES: tuple[str, ...] = ("fornecedor", "deposito", "forma_pagamento")

#: Code tables whose size is fixed by the business (6, about 50 and about 60 rows).
CODE_TABLES: tuple[str, ...] = ("status_pedido", "categoria", "cupom_desconto")

#: Order status labels as stored in status_pedido.descricao.
STATUS_AWAITING = "Awaiting payment"
STATUS_PAID = "Paid"
STATUS_PICKING = "Picking"
STATUS_SHIPPED = "Shipped"
STATUS_DELIVERED = "Delivered"
STATUS_CANCELLED = "Cancelled"
#: Statuses in which an order has been paid: paid, picking, shipped, delivered.
PAID_STATUSES = (STATUS_PAID, STATUS_PICKING, STATUS_SHIPPED, STATUS_DELIVERED)

#: Customer status codes of tb_cliente.status: active, inactive, blocked.
CUSTOMER_CODES = ("A", "I", "B")
#: Lookup rows built from those codes: (id, code, label).
CUSTOMER_STATUS_ROWS = ((1, "A", "Active"), (2, "I", "Inactive"), (3, "B", "Blocked"))

#: The known ids of warehouses and payment methods, for reports that need no names.
KNOWN_WAREHOUSES = (1, 2, 3)
KNOWN_PAYMENT_METHODS = (1, 2, 3, 4)


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}"


@dataclass(frozen=True)
class Check:
    """A value rule. Only a false result fails; a NULL operand passes."""
    table: str
    name: str
    sql: str
    legacy: bool = False


@dataclass
class TableRules:
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    fixed_codes: tuple[str, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)


#: Key, required columns, unique columns, text lengths and defaults of each legacy table.
#: Defaults of "now" are marked with the string "now" and filled with the run's time.
RULES: dict[str, TableRules] = {
    "status_pedido": TableRules(key=("id_status",), not_null=("descricao",)),
    "categoria": TableRules(key=("cat_id",), not_null=("cat_nome",), lengths={"cat_nome": 100}),
    "cupom_desconto": TableRules(
        key=("id_cupom",), not_null=("codigo",), unique=("codigo",), lengths={"codigo": 30},
        defaults={"ativo": True}),
    "tb_cliente": TableRules(
        key=("id_cliente",), not_null=("nome", "email"), unique=("email", "cpf"),
        lengths={"nome": 150, "email": 150, "cpf": 14, "telefone": 20, "status": 1},
        fixed_codes=("status",), defaults={"dt_cadastro": "now", "status": "A"}),
    "endereco_cliente": TableRules(
        key=("id_endereco",), not_null=("cliente_id", "logradouro", "cidade", "uf", "cep"),
        lengths={"logradouro": 200, "numero": 10, "complemento": 100, "bairro": 100,
                 "cidade": 100, "uf": 2, "cep": 9},
        fixed_codes=("uf",), defaults={"principal": False}),
    "produto": TableRules(
        key=("id_produto",), not_null=("sku", "nome_produto", "preco_custo", "preco_venda"),
        unique=("sku",), lengths={"sku": 50, "nome_produto": 200},
        defaults={"ativo": True, "dt_cadastro": "now"}),
    "estoque_produto": TableRules(
        key=("produto_id", "deposito_id"), not_null=("qtd_disponivel", "qtd_reservada"),
        defaults={"qtd_disponivel": 0, "qtd_reservada": 0}),
    "pedido": TableRules(
        key=("id_pedido",), not_null=("cliente_id", "status_id"),
        defaults={"dt_pedido": "now", "valor_frete": Decimal("0.00"), "valor_desconto": Decimal("0.00")}),
    "item_pedido": TableRules(
        key=("id_item",), not_null=("pedido_id", "produto_id", "quantidade", "preco_unitario")),
    "pagamento": TableRules(
        key=("id_pagamento",), not_null=("pedido_id", "forma_id", "valor"),
        defaults={"aprovado": False, "parcelas": 1}),
    "avaliacao_produto": TableRules(
        key=("id_avaliacao",), not_null=("produto_id", "cliente_id", "nota"),
        defaults={"dt_avaliacao": "now"}),
    "pedido_cupom": TableRules(key=("pedido_id", "cupom_id")),
}

#: Foreign keys whose parent table exists (supplier, warehouse and payment
#: method ids have no table and are not checked).
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("endereco_cliente", "cliente_id", "tb_cliente", "id_cliente"),
    ForeignKey("pedido", "cliente_id", "tb_cliente", "id_cliente"),
    ForeignKey("avaliacao_produto", "cliente_id", "tb_cliente", "id_cliente"),
    ForeignKey("categoria", "cat_pai", "categoria", "cat_id"),
    ForeignKey("produto", "categoria_id", "categoria", "cat_id"),
    ForeignKey("estoque_produto", "produto_id", "produto", "id_produto"),
    ForeignKey("item_pedido", "produto_id", "produto", "id_produto"),
    ForeignKey("avaliacao_produto", "produto_id", "produto", "id_produto"),
    ForeignKey("pedido", "endereco_entrega_id", "endereco_cliente", "id_endereco"),
    ForeignKey("pedido", "status_id", "status_pedido", "id_status"),
    ForeignKey("item_pedido", "pedido_id", "pedido", "id_pedido"),
    ForeignKey("pagamento", "pedido_id", "pedido", "id_pedido"),
    ForeignKey("pedido_cupom", "pedido_id", "pedido", "id_pedido"),
    ForeignKey("pedido_cupom", "cupom_id", "cupom_desconto", "id_cupom"),
)

#: Value checks of the legacy layout (legacy=True) and the clean layout.
CHECKS: tuple[Check, ...] = (
    Check("produto", "preco_custo", "preco_custo >= 0"),
    Check("produto", "preco_venda", "preco_venda >= 0"),
    Check("estoque_produto", "qtd_disponivel", "qtd_disponivel >= 0"),
    Check("estoque_produto", "qtd_reservada", "qtd_reservada >= 0"),
    Check("pedido", "valor_frete", "valor_frete >= 0"),
    Check("pedido", "valor_desconto", "valor_desconto >= 0"),
    Check("item_pedido", "quantidade", "quantidade > 0", legacy=True),
    Check("item_pedido", "preco_unitario", "preco_unitario >= 0"),
    Check("pagamento", "valor", "valor >= 0"),
    Check("pagamento", "parcelas", "parcelas > 0"),
    Check("avaliacao_produto", "nota", "nota BETWEEN 1 AND 5", legacy=True),
    Check("cupom_desconto", "percentual", "percentual BETWEEN 0 AND 100"),
    Check("cupom_desconto", "valor_fixo", "valor_fixo >= 0"),
    Check("cupom_desconto", "one_discount",
          "(percentual IS NOT NULL AND valor_fixo IS NULL) OR (percentual IS NULL AND valor_fixo IS NOT NULL)"),
)

#: Numeric limits of the legacy types: money must stay below 10^8, a percentage below 1000.
MONEY_LIMIT = Decimal(10) ** 8
PERCENT_LIMIT = Decimal(1000)


def numeric_limits(table: str) -> dict[str, Decimal]:
    """Absolute upper bounds (exclusive) of the table's decimal columns."""
    limits = {}
    for f in LEGACY_SCHEMAS[table].fields:
        if f.dataType == MONEY:
            limits[f.name] = MONEY_LIMIT
        elif f.dataType == PERCENT:
            limits[f.name] = PERCENT_LIMIT
    return limits


def required_columns(table: str) -> tuple[str, ...]:
    """Key columns followed by the other NOT NULL columns, without repeats."""
    rules = RULES[table]
    cols = list(rules.key)
    cols += [c for c in rules.not_null if c not in cols]
    return tuple(cols)


def composite_key(table: str) -> bool:
    return len(RULES[table].key) > 1
