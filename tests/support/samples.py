"""Sample inputs for each source format. All people, accounts and cards are synthetic."""

import json
from urllib.parse import parse_qsl, urlsplit

EXPORT_CSV = """Extrato;;;;;;;
Conta 0001;;;;;;;
Data;Documento;Histórico;Débito;Crédito;Saldo;Descrição;Unnamed: 7
05/03/2025;123;DOC/TEDInternet;8,00;;1492,50;Tarifa;x
06/03/2025;124;Crédito PIX;N/A;35,80;1528,30;João;
;;;;;;;
Ouvidoria;;;;;;;
"""

STATEMENT_CSV = """EXTRATO DE CONTA CORRENTE

Data Lançamento,Data Contábil,Título,Descrição,Entrada(R$),Saída(R$),Saldo do Dia(R$)
07/03/2025,07/03/2025,Boleto,NET Serviços,0.00,"99,90","1.234,56",extra
08/03/2025,,Pix recebido,Tela 5" Maria,50.00
Total,,,,50.00,"99.90",
"""

BILL_LINES = [
    "Vencimento 10/04/2025",
    "ANA LIMA | SISPRIME MASTERCARD - 0123",
    "Data Descrição Valor",
    "05/03/2025 Sabão & Cia - 2/10 1.234,56",
    "07/03/2025 Cloud US 10,00 58,30",
    "08/03/2025 Posto Total 90,00",
    "09/03/2025 Padaria 12,00",
    "RUI DIAS | SISPRIME MASTERCARD",
    "Data Descrição Valor",
    "11/03/2025 Estorno -20,00",
]


def echoing_service(url, headers, timeout):
    """Stub the API: echo the query and headers for the first two pages, and return 500 for company B's machines."""
    query = dict(parse_qsl(urlsplit(url).query))
    if query.get("cnpj") == "B" and "/maquinas" in url:
        return 500, "busy"
    return 200, json.dumps([query | headers] if int(query["pagina"]) < 2 else [])
