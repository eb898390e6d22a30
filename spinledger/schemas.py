"""Schema definitions for all tables.

Dashboards depend on these column names. Prefix conventions: ``cd_`` key, ``ds_`` text, ``dt_`` date,
``dh_`` timestamp, ``fl_`` flag, ``nr_`` number and ``vl_`` amount.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """The storage location, schema and constraints of a warehouse table."""

    layer: str
    stored_as: str
    columns: str
    key: str | None = None
    required: tuple[str, ...] = ()
    partition_by: str | None = None
    newest_first: str | None = None
    """The date column to sort by across all files, which enables data skipping in queries for recent rows."""

    @property
    def constrained(self) -> bool:
        return bool(self.key or self.required)


LOAD_TIME_COLUMN = "datepartition"
SALES_LOAD_TIME_COLUMN = "dt_partition"

# Staging table of parsed sales between raw and silver. All sales tables and reports derive from it.
SALE_RECORDS = "sale_records"

_RAW_BASE_SCHEMA = "id bigint, timestampextraction timestamp_ntz, payload string"
RAW_SCHEMA = f"{_RAW_BASE_SCHEMA}, hashid string, origin string"
_LOAD_TIME_DDL = f"{LOAD_TIME_COLUMN} timestamp_ntz"

TABLES = {
    "raw_pos": TableSpec(
        "raw",
        "laundry_system",
        f"{RAW_SCHEMA}, basename string",
        partition_by="basename",
    ),
    "raw_bank1": TableSpec("raw", "bank1", RAW_SCHEMA),
    "raw_bank1_cartao": TableSpec("raw", "bank1_cartao", RAW_SCHEMA),
    "raw_bank2": TableSpec("raw", "bank2", RAW_SCHEMA),
    "raw_bank3": TableSpec("raw", "bank3", RAW_SCHEMA),
    "silver_bank1": TableSpec(
        "silver",
        "bank1",
        f"""ds_banco string, datatransacao date, documento string, historico string, debito double,
        credito double, saldo double, descricao string, {_LOAD_TIME_DDL}""",
    ),
    "silver_bank3": TableSpec(
        "silver",
        "bank3",
        f"""ds_banco string, datatransacao date, datacontabil date, titulo string, descricao string,
        entrada double, saida double, saldo_do_dia double, {_LOAD_TIME_DDL}""",
    ),
    "silver_cards": TableSpec(
        "silver",
        "bank1_cartoes",
        f"""ds_banco string, data_transacao date, dt_vencimento_fatura date, portador string, cartao string,
        descricao string, valores_extraidos decimal(12,2), {_LOAD_TIME_DDL}""",
    ),
    "silver_settlements": TableSpec(
        "silver",
        "bank2",
        f"""documento string, stonecode bigint, categoria string, datavenda timestamp_ntz, datavencimento date,
        datavencimentooriginal date, bandeira string, produto string, stoneid bigint, qtdparcelas int,
        noparcela int, valorbruto double, valorliquido double, descontomdr double, descontoantecipacao double,
        descontounificado double, ultimostatus string, dataultimostatus timestamp_ntz, {_LOAD_TIME_DDL}""",
    ),
    "silver_stores": TableSpec(
        "silver",
        "laundry_system_lavanderias",
        f"id bigint, nome string, empresa string, cnpj string, endereco string, cidade string, uf string, {_LOAD_TIME_DDL}",
    ),
    "silver_machines": TableSpec(
        "silver",
        "laundry_system_maquinas",
        f"id bigint, idlavanderia bigint, nome string, tipo string, {_LOAD_TIME_DDL}",
    ),
    "silver_customers": TableSpec(
        "silver",
        "laundry_system_clientes",
        f"""id bigint, cpf bigint, nome string, email string, genero string, telefone string,
        datacadastro timestamp_ntz, primeiracompra timestamp_ntz, ultimacompra timestamp_ntz,
        datanascimento timestamp_ntz, {_LOAD_TIME_DDL}""",
    ),
    "silver_sales": TableSpec(
        "silver",
        "laundry_system_vendas",
        f"""idlavanderia bigint, lavanderia string, documentoempresa string, idvenda bigint, data timestamp_ntz,
        status string, tipopagamento string, codigoautorizacaoemissor string, coderro string, erro string,
        cupom string, voucher string, nomecategoriavoucher string, valor double, valorsemdesconto double,
        provedor string, adquirente string, bandeiracartao string, tipocartao string, requisicao string,
        cpfcliente string, nomecliente string, telefonecliente string, emailcliente string, {_LOAD_TIME_DDL}""",
    ),
    "silver_cycles": TableSpec(
        "silver",
        "laundry_system_ciclos",
        f"""idlavanderia bigint, lavanderia string, documentoempresa string, idvenda bigint, data timestamp_ntz,
        status string, tipopagamento string, bandeiracartao string, tipocartao string,
        codigoautorizacaoemissor string, coderro string, erro string, valor double, valorsemdesconto double,
        maquina string, tiposervico string, servico string, cpfcliente string, nomecliente string,
        telefonecliente string, emailcliente string, {_LOAD_TIME_DDL}""",
    ),
    "category_overrides": TableSpec(
        "rules",
        "ajustes_manuais_transacoes",
        "cd_transacao string, texto_busca string",
        key="cd_transacao",
    ),
    "category_rules": TableSpec(
        "rules",
        "regexpadrao_detalhes_transacoes",
        "nr_prioridade int, ds_regex string, ds_categoria string",
    ),
    "category_catalog": TableSpec(
        "rules",
        "padronizacao_categorias_transacoes",
        """cd_descricao bigint, descricao string, ds_grupo string, ds_categoria string, ds_detalhe string,
        ds_tipodebito string, fl_fixo boolean, fl_operacional boolean, fl_diluivel boolean,
        fl_recorrente boolean, fl_custociclo boolean""",
        key="cd_descricao",
    ),
    "dim_banks": TableSpec(
        "gold", "d_bancos", "cd_banco int, ds_banco string", key="cd_banco"
    ),
    "fact_account": TableSpec(
        "gold",
        "f_contacorrente",
        """cd_transacao string, cd_banco int, dt_transacao date, fl_debito boolean, cd_detalhetransacao bigint,
        vl_transacao decimal(14,2)""",
        required=("cd_transacao", "cd_banco", "dt_transacao"),
        newest_first="dt_transacao",
    ),
    "fact_card": TableSpec(
        "gold",
        "f_faturacartao",
        """cd_transacao string, cd_banco int, ds_portador string, nr_cartao int, dt_transacao date, dt_fatura date,
        fl_parcelado boolean, nr_parcela int, nr_totalparcelas int, fl_debito boolean,
        cd_detalhetransacao bigint, vl_transacao double""",
        required=(
            "cd_transacao",
            "cd_banco",
            "ds_portador",
            "dt_transacao",
            "dt_fatura",
        ),
    ),
    "dim_stores": TableSpec(
        "gold",
        "d_lavanderias",
        "cd_lavanderia bigint, ds_lavanderia string, cd_cnpj string",
        key="cd_lavanderia",
    ),
    "dim_customers": TableSpec(
        "gold",
        "d_clientes",
        f"""nr_cpfcliente bigint, ds_nome string, ds_email string, ds_genero string, ds_telefone string,
        dt_nascimento date, dt_cadastro date, {_LOAD_TIME_DDL}""",
        key="nr_cpfcliente",
    ),
    "dim_machines": TableSpec(
        "gold",
        "d_maquinas",
        "cd_maquina bigint, cd_lavanderia bigint, ds_maquina string, ds_servico string",
        key="cd_maquina",
    ),
    "dim_payment_methods": TableSpec(
        "gold",
        "d_metodopagamento",
        "cd_modalidadepagamento int, ds_tipo string, ds_bandeiracartao string, ds_tipopagamento string",
    ),
    "dim_failures": TableSpec(
        "gold", "d_falhas", "cd_erro int, cd_erroapi int, ds_erro string", key="cd_erro"
    ),
    "dim_vouchers": TableSpec(
        "gold", "d_voucher", "cd_voucher string, ds_nome string", key="cd_voucher"
    ),
    "dim_coupons": TableSpec(
        "gold", "d_cupom", "cd_cupom int, ds_cupom string", key="cd_cupom"
    ),
    "fact_sales": TableSpec(
        "gold",
        "f_vendas",
        f"""dh_venda timestamp_ntz, dt_compensacaopagamento date, ds_statuspagamento string, cd_venda bigint,
        cd_lavanderia bigint, fl_status boolean, nr_cpfcliente bigint, cd_modalidadepagamento int, cd_erro int,
        cd_cupom int, cd_voucher string, vl_bruto double, vl_custooperacional double, vl_brutosemdesconto double,
        vl_liquido double, {SALES_LOAD_TIME_COLUMN} timestamp_ntz""",
    ),
    "fact_cycles": TableSpec(
        "gold",
        "f_ciclos",
        """dh_ciclo timestamp_ntz, cd_venda bigint, cd_lavanderia bigint, cd_maquina bigint, fl_status boolean,
        cd_erro int, cd_modalidadepagamento int, nr_cpfcliente bigint""",
    ),
}


def get_layer_tables(layer: str) -> list[str]:
    """Return the names of a layer's tables in load order."""
    return [name for name, spec in TABLES.items() if spec.layer == layer]


# Input tables in a data directory: previously ingested raw data, rules, and recorded input pending ingestion.
INPUT_SCHEMAS = {
    **dict.fromkeys(get_layer_tables("raw"), _RAW_BASE_SCHEMA),
    "raw_pos": f"{_RAW_BASE_SCHEMA}, basename string",
    **{name: TABLES[name].columns for name in get_layer_tables("rules")},
    "api_pages": "run_id bigint, entity string, window_no int, page_no int, http_status int, body string",
    "landing_files": "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, content string",
    "sheet_rows": "file_name string, row_no int, cells array<string>",
    "bill_lines": "file_name string, line_no int, line string",
}
