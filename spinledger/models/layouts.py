"""Field mappings that define the source payload key and parser for each silver column."""

from spinledger.functions.parsing import (
    any_date,
    comma_number,
    day_first_date,
    day_first_time,
    grouped_money,
    integer,
    iso_time,
    local_time,
    long_integer,
    number,
)
from spinledger.operators.payloads import Field

# Most bank 1 exports drop accented characters, so the affected keys have a fallback spelling.
BANK1_LINE = {
    "datatransacao": Field("data", day_first_date),
    "documento": Field("documento"),
    "historico": Field("histrico", fallback="historico"),
    "debito": Field("dbito", comma_number, fallback="debito"),
    "credito": Field("crdito", comma_number, fallback="credito"),
    "saldo": Field("saldo", comma_number),
    "descricao": Field("descrio", fallback="descricao"),
}

BANK3_LINE = {
    "datatransacao": Field("data_lancamento", any_date, checked=False),
    "datacontabil": Field("data_contabil", any_date, checked=False),
    "titulo": Field("titulo"),
    "descricao": Field("descricao"),
    "entrada": Field("entrada", comma_number),
    "saida": Field("saida", comma_number),
    "saldo_do_dia": Field("saldo_do_dia", comma_number),
}

CARD_LINE = {
    "data_transacao": Field("data_transacao", day_first_date),
    "dt_vencimento_fatura": Field("dt_vencimento_fatura", day_first_date),
    "portador": Field("portador"),
    "cartao": Field("cartao"),
    "descricao": Field("descricao"),
    "valores_extraidos": Field("valores_extraidos", grouped_money, array=True),
}

SETTLEMENT = {
    "documento": Field("documento"),
    "stonecode": Field("stonecode", long_integer),
    "categoria": Field("categoria"),
    "datavenda": Field("data_da_venda", day_first_time),
    "datavencimento": Field("data_de_vencimento", day_first_date),
    "datavencimentooriginal": Field("data_de_vencimento_original", day_first_date),
    "bandeira": Field("bandeira"),
    "produto": Field("produto"),
    "stoneid": Field("stone_id", long_integer),
    "qtdparcelas": Field("qtd_de_parcelas", integer),
    "noparcela": Field("no_da_parcela", integer),
    "valorbruto": Field("valor_bruto", comma_number),
    "valorliquido": Field("valor_liquido", comma_number),
    "descontomdr": Field("desconto_de_mdr", comma_number),
    "descontoantecipacao": Field("desconto_de_antecipacao", comma_number),
    "descontounificado": Field("desconto_unificado", comma_number),
    "ultimostatus": Field("ultimo_status"),
    "dataultimostatus": Field("data_do_ultimo_status", day_first_time),
}

STORE = {
    "id": Field("id", long_integer),
    "nome": Field("nome"),
    "empresa": Field("empresa"),
    "cnpj": Field("documentoEmpresa.identificador"),
    "logradouro": Field("endereco.logradouro"),
    "numero": Field("endereco.numero"),
    "complemento": Field("endereco.complemento"),
    "cidade": Field("endereco.nomeCidade"),
    "uf": Field("endereco.cidade.uf"),
}

MACHINE = {
    "id": Field("id", long_integer),
    "idlavanderia": Field("idLavanderia", long_integer),
    "nome": Field("nome"),
    "tipo": Field("tipo"),
}

CUSTOMER = {
    "id": Field("id", long_integer),
    "cpf": Field("cpf", long_integer),
    "nome": Field("nome"),
    "email": Field("email"),
    "genero": Field("genero"),
    "telefone": Field("telefone"),
    "datacadastro": Field("dataCadastro", iso_time),
    "primeiracompra": Field("primeiraCompra", iso_time),
    "ultimacompra": Field("ultimaCompra", iso_time),
    "datanascimento": Field("dataNascimento", iso_time),
}

SALE = {
    "idlavanderia": Field("idLavanderia", long_integer),
    "lavanderia": Field("lavanderia"),
    "documentoempresa": Field("documentoEmpresa.identificador"),
    "idvenda": Field("idVenda", long_integer),
    "data": Field("data", local_time),
    "status": Field("status"),
    "tipopagamento": Field("tipoPagamento"),
    "codigoautorizacaoemissor": Field("codigoAutorizacaoEmissor"),
    "coderro": Field("codErro"),
    "erro": Field("erro"),
    "cupom": Field("cupom"),
    "voucher": Field("voucher"),
    "nomecategoriavoucher": Field("nomeCategoriaVoucher"),
    "valor": Field("valor", number),
    "valorsemdesconto": Field("valorSemDesconto", number),
    "provedor": Field("provedor"),
    "adquirente": Field("adquirente"),
    "bandeiracartao": Field("bandeiraCartao"),
    "tipocartao": Field("tipoCartao"),
    "requisicao": Field("requisicao", digits=True),
    "cpfcliente": Field("cpfCliente"),
    "nomecliente": Field("nomeCliente"),
    "telefonecliente": Field("telefoneCliente"),
    "emailcliente": Field("emailCliente"),
}

# Codes stored as strings in silver and parsed as integers downstream.
SALE_CODES = {
    "cpf": Field("cpfCliente", long_integer),
    "error_code": Field("codErro", integer),
}

SALE_ITEMS = {"items": Field("pedido.itens", array=True)}

ITEM = {
    "maquina": Field("maquina"),
    "tiposervico": Field("tipoServico"),
    "servico": Field("servico"),
}
