"""Edge-case test tables with nulls, duplicates, ties, skewed keys and deliberately malformed values.

All names, tax IDs, addresses and amounts are synthetic.
"""

import csv
import hashlib
import io
import json
from datetime import datetime, timedelta
from random import Random

from spinledger.operators.running import ROWS_PER_BLOCK

MISSING = object()
EMPTY_VALUES = [None, MISSING, ""]
INVALID_JSON_OBJECTS = [
    "[]",
    '[{"id": 1}]',
    "null",
    '"text"',
    "7",
    "",
    '{"id": ',
    "{'id': 1}",
]

VALID_DATES = [
    "05/03/2025",
    "5/3/2025",
    "09/03/2025 2:30",
    " 28/02/2025 ",
    "31/12/2024 23:59:59",
    "01/04/2025",
    "15/06/2025",
]
INVALID_DATES = [
    "31/02/2025",
    "05/03/25",
    "2025-03-05",
    "05/03/2025 25:00",
    "05.03.2025",
    "\t05/03/2025",
    "05/03/2025\n",
]
VALID_AMOUNTS = [
    "8,00",
    "0,01",
    "79,99",
    "80",
    "0",
    "-12,50",
    " 17,9 ",
    "+3",
    "1,005",
    "10000000,5",
    "2.5",
]
INVALID_AMOUNTS = [
    "1.234,56",
    "R$ 5,00",
    "NaN",
    "Infinity",
    "5,",
    ",5",
    "1d",
    "\u00a0",
    "0x10",
]
TEXTS = [
    "Estorno PIX",
    "DOC/TEDInternet",
    " Déb Cartão ",
    "NET Serviços",
    "PIX cliente",
    "Aluguel\tSala",
    "Straße Œuf",
]
RARE_TEXTS = [
    "Cafe\u0301 🙂",
    "a\nb",
    "  ",
    "ÁGUA  & luz",
    "pix devolvido",
    "Posto nº 1",
]
LABELS = [
    "Estorno ciclos PIX",
    "Pagamento de Cliente via PIX",
    "Aluguel",
    "Conta de Internet",
    "aluguel",
    None,
]

RULES = [
    (1, "estorno.*pix", LABELS[0]),
    (2, r"\bpix cliente\b", LABELS[1]),
    (2, "pix", "Aluguel"),
    (2, "pix", "Aluguel"),
    (2, "pix", None),
    (3, "strasse|cafe", None),
    (None, "^ ?alug", "Aluguel"),
    (4, "luz +$", "Sem catálogo"),
    (0, "(", "Aluguel"),
    (0, "[[:digit:]]", "Aluguel"),
    (0, r"\yposto\y", "Aluguel"),
    (0, "ÁGUA", "Aluguel"),
    (0, None, "Aluguel"),
]


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    entities = {
        "vendas": (gen.sale, 900),
        "clientes": (gen.customer, 120),
        "maquinas": (gen.machine, 30),
    }
    entities["lavanderias"] = (gen.store, 15)
    pos_rows = [
        (payload, name)
        for name, (factory, size) in entities.items()
        for payload in gen.payloads(factory, size)
    ]
    card_payloads = [*gen.payloads(gen.card_line, 200), *gen.copied_bills()]
    labels = [
        *LABELS,
        "Aluguel",
        "Transação não Identificada - Avaliar",
        "Tarifa DOC/TED Sisprime",
    ]
    return {
        "raw_pos": gen.raw(pos_rows),
        "raw_bank1": gen.raw(zip(gen.payloads(gen.bank1_line, 500))),
        "raw_bank3": gen.raw(zip(gen.payloads(gen.bank3_line, 200))),
        "raw_bank2": gen.raw(zip(gen.payloads(gen.settlement, 400))),
        "raw_bank1_cartao": gen.raw(zip(card_payloads)),
        "api_pages": list(
            gen.pages(
                [
                    payload
                    for payload, _ in pos_rows
                    if payload not in INVALID_JSON_OBJECTS
                ]
            )
        ),
        "landing_files": [gen.landing_file(file_id) for file_id in range(90)],
        "sheet_rows": [
            row for n in range(40) for row in gen.numbered(f"sheet {n}.xls", gen.grid())
        ],
        "bill_lines": [
            row
            for n in range(20)
            for row in gen.numbered(f"{n}.{gen.one('pdf', 'PDF', 'txt')}", gen.bill())
        ],
        "category_rules": RULES,
        "category_overrides": gen.overrides(),
        "category_catalog": [
            (
                key,
                label,
                *gen.choices(["a", "b", None], k=4),
                *gen.choices([True, True, False, None], k=5),
            )
            for key, label in enumerate(labels, 2**31)
        ],
    }


class _EdgeCaseGenerator(Random):
    def one(self, *options):
        return self.choice(options)

    def mostly(self, common_values, edge_cases=()):
        return (
            self.choice(common_values)
            if self.random() < 0.85
            else self.choice([*edge_cases, *EMPTY_VALUES])
        )

    def day(self):
        return self.mostly(VALID_DATES, INVALID_DATES)

    def amount(self):
        return self.mostly(VALID_AMOUNTS, INVALID_AMOUNTS)

    def text(self):
        return self.mostly(TEXTS, RARE_TEXTS)

    def key(self, max_id):
        """Generate an ID up to ``max_id``, sometimes malformed. A third of the draws use the same hot key."""
        value = 1 if self.random() < 1 / 3 else self.randint(1, max_id)
        return self.mostly(
            [value, str(value)], [f" 0{value} ", f"{value}.0", "1E3", 2**63, "x"]
        )

    def moment(self):
        start = datetime(
            *self.one((2025, 3, 9, 2), (2025, 3, 9, 2), (2025, 3, 1, 2), (2024, 12, 31))
        )
        minutes = self.one(
            0, 1, 15, 16, 30, 105, 196, 200, 9000, self.randrange(90_000)
        )
        timestamp = (start + timedelta(minutes=minutes)).isoformat() + self.one(
            "Z", "Z", "", "-03:00", ".250Z"
        )
        return self.mostly(
            [timestamp],
            ["2025-03-05", "2025-02-30T10:00:00Z", "2025-03-05T10:00", "05/03/2025"],
        )

    def payloads(self, factory, size):
        records = [
            {key: value for key, value in factory().items() if value is not MISSING}
            for _ in range(size)
        ]
        reformatted = [
            json.dumps(record, sort_keys=True, indent=1, ensure_ascii=False)
            for record in records[:10]
        ]
        return [
            *map(json.dumps, records),
            *reformatted,
            *INVALID_JSON_OBJECTS,
            INVALID_JSON_OBJECTS[0],
        ]

    def raw(self, rows):
        rows = list(rows)
        load_times = [datetime(2025, month, 9, 2, 30) for month in (3, 4, 6, 11, 12)]
        ids = self.sample(range(3 * ROWS_PER_BLOCK), len(rows))
        return [
            (raw_id, self.choice(load_times), *row)
            for raw_id, row in zip(ids, rows, strict=True)
        ]

    def numbered(self, file_name, rows):
        """Assign non-contiguous row numbers that span a block boundary to a file's rows."""
        row_numbers = sorted(
            self.sample(
                range(ROWS_PER_BLOCK - 6, ROWS_PER_BLOCK + 2 * len(rows)), len(rows)
            )
        )
        return [
            (file_name, row_number, row)
            for row_number, row in zip(row_numbers, rows, strict=True)
        ]

    def sale(self):
        def make_item():
            return {
                "maquina": self.one("L1", " l1", "S1", None),
                "tipoServico": self.one("LAVAGEM", "lavagem", None),
            }

        items = [
            self.one(make_item(), make_item(), make_item(), None, 5)
            for _ in range(self.randrange(4))
        ]
        return {
            "idVenda": self.key(900),
            "idLavanderia": self.key(3),
            "documentoEmpresa": self.mostly(
                [{"identificador": self.one("001", "002", None)}], ["003", [1]]
            ),
            "data": self.moment(),
            "status": self.mostly(["SUCESSO", "SUCESSO", "FALHA"], ["sucesso"]),
            "tipoPagamento": self.mostly(["PIX", "TEF"], ["pix ", "É", "～", "🙂"]),
            "bandeiraCartao": self.mostly([None, "Visa"]),
            "tipoCartao": self.mostly([None]),
            "valor": self.mostly([17.9, 20, "35.80", 1.005, 0], ["17,90", True, -3.5]),
            "valorSemDesconto": self.mostly([20, 40.0]),
            "codErro": self.mostly(["", "5", "05", 7], ["E1", "3000000000", " "]),
            "erro": self.mostly(["Negada", "negada "]),
            "cupom": self.mostly([None, "", "PROMO", "VERÃO"], ["promo ", "verão"]),
            "voucher": self.mostly(["", "V1", "V2"], [" "]),
            "nomeCategoriaVoucher": self.mostly(["Brinde", None]),
            "requisicao": self.mostly(
                [self.key(40)], ["12345678901234.0", 12345678901234.0, "+2"]
            ),
            "cpfCliente": self.key(25),
            "pedido": self.mostly(
                [{"itens": items}],
                [{"itens": None}, {"itens": "x"}, {"itens": make_item()}, [1], {}],
            ),
            "nomeCliente": self.text(),
        }

    def customer(self):
        return {
            "id": self.key(90),
            "cpf": self.mostly([f"{self.randrange(150):011}"], ["***"]),
            "email": self.mostly(
                [f"{self.one('a', ' A')}{self.randrange(80)}@example.test"], [" "]
            ),
            "telefone": self.mostly(
                [f"{self.one('0', '(0) ')}{self.randrange(80)}"], ["-"]
            ),
            "nome": self.text(),
            "dataCadastro": self.moment(),
            "ultimaCompra": self.moment(),
            "dataNascimento": self.mostly(
                ["1990-01-31T00:00:00Z"], ["0001-01-01T00:00:00", "1582-10-10"]
            ),
        }

    def machine(self):
        machine_type = self.mostly(["LAVAGEM"], ["Lavagem "])
        return {
            "id": self.key(12),
            "idLavanderia": self.key(3),
            "nome": self.mostly(["L1", "S1", "S2"]),
            "tipo": machine_type,
        }

    def store(self):
        address = {
            "logradouro": self.one("Rua A", None),
            "numero": self.one(7, "", None),
            "cidade": self.one({"uf": "XA"}, "B"),
        }
        return {
            "id": self.key(4),
            "endereco": self.mostly([address]),
            "nome": self.text(),
            "Nome": "other case",
        }

    def bank1_line(self):
        has_garbled_keys = self.random() < 0.7
        return {
            "data": self.mostly(VALID_DATES[:2], VALID_DATES + INVALID_DATES),
            "documento": self.mostly([None], ["12", " 12"]),
            "histrico" if has_garbled_keys else "historico": self.text(),
            "dbito" if has_garbled_keys else "debito": self.one(
                self.amount(), self.amount(), None
            ),
            self.one("crdito", "credito"): self.amount(),
            "saldo": self.mostly([None], VALID_AMOUNTS + INVALID_AMOUNTS),
            "descrio": self.mostly([None], RARE_TEXTS),
            "descricao": self.mostly([MISSING], RARE_TEXTS),
        }

    def bank3_line(self):
        return {
            "data_lancamento": self.mostly(
                ["2025-03-05 00:00:00", "05/03/2025", "01/04/2025"],
                ["NaT", *VALID_DATES],
            ),
            "data_contabil": self.day(),
            "titulo": self.text(),
            "descricao": self.text(),
            "entrada": self.mostly([0.0, 80, 12345678.9, self.amount()]),
            "saida": self.mostly([0.0, 0, self.amount()], [1e13, 0.00001]),
            "saldo_do_dia": self.mostly([10000000.5, "8,00"]),
        }

    def settlement(self):
        return {
            "documento": self.mostly(["001", "002"]),
            "stonecode": self.key(2),
            "stone_id": self.mostly([self.key(60)], ["12345678901234", "1,2E+13"]),
            "no_da_parcela": self.mostly(["1", "1", "2"], ["3000000000"]),
            "bandeira": self.mostly(["Visa"]),
            "ultimo_status": self.mostly(["Pago", "Pago", "Pendente"], ["Cancelado"]),
            **{
                key: self.day()
                for key in (
                    "data_da_venda",
                    "data_de_vencimento",
                    "data_do_ultimo_status",
                )
            },
            **{
                key: self.amount()
                for key in ("valor_bruto", "valor_liquido", "desconto_de_mdr")
            },
        }

    def card_line(self):
        suffix = self.one(
            "",
            "",
            " - 1/3",
            " - 02/03",
            " - 3/3",
            " - 4/3",
            " - 1/100",
            " - 1/3\n",
            " - 3000000000/2",
        )
        return {
            "arquivo": self.mostly(["a.pdf", "b.pdf", "c.pdf"]),
            "portador": self.mostly(["ANA"], [" Ana"]),
            "cartao": self.mostly(["0123"], ["12a"]),
            "data_transacao": self.mostly(VALID_DATES[:2], INVALID_DATES),
            "dt_vencimento_fatura": self.day(),
            "descricao": self.mostly(
                [self.choice(TEXTS) + suffix],
                ["Pag de Fatura Via Deb Aut", *RARE_TEXTS],
            ),
            "valores_extraidos": self.mostly(
                [[self.choice(VALID_AMOUNTS)], ["1.234,56", "1,00"]],
                [[], [None], ["9" * 11], ["x"]],
            ),
        }

    def copied_bills(self):
        lines = {"x": "ab", "y": "bab", "z": "a", "w": "ba"}
        record = {"portador": None, "valores_extraidos": ["2,50"]}
        return [
            json.dumps({"arquivo": name, "linha_original": line, **record})
            for name in lines
            for line in lines[name]
        ]

    def overrides(self):
        account_keys = [
            f"2025-03-05|{amount}|True|{text}"
            for amount in ("8", "0.01", "80", "79.99")
            for text in ("estorno pix", "doctedinternet", "deb cartao")
        ]
        card_keys = [
            f"2025-03-05|ana 0123 {text}"
            for text in ("pix cliente", "net servicos", "strasse oeuf", "nobody")
        ]
        return [
            (hashlib.md5(key.encode()).hexdigest(), self.choice(LABELS))
            for key in account_keys + card_keys
        ]

    def pages(self, existing_payloads):
        def make_body():
            new_payloads = (
                json.dumps(self.machine(), default=lambda _: None) for _ in range(4)
            )
            records = [
                self.one(payload, self.choice(existing_payloads))
                for payload in new_payloads
            ]
            return f"[{', '.join([*records, *self.one([], [], ['null', '7', '"x"'])])}]"

        for run_id in range(14):
            for entity, window_no in (
                ("vendas", 0),
                ("vendas", 1),
                ("lavanderias", 0),
                ("clientes", 0),
            ):
                for page_no in self.sample(range(-1, 4), 4):
                    is_malformed = self.random() < 0.04
                    body = (
                        self.one(None, "{}", "[1,", "")
                        if is_malformed
                        else self.one(make_body(), make_body(), " [ ] ")
                    )
                    yield run_id, entity, window_no, page_no, (
                        500 if self.random() < 0.03 else 200
                    ), body

    def grid(self):
        headers = [
            "Data",
            "Valor",
            "Valor",
            "valor_2",
            "Nº - Lote",
            "Hist�rico",
            "Débito",
        ]
        headers += [" UNNAMED: 3", None, " ", "ﬁm ½™"]
        cells = ["1", "1", "2,5", " x ", 'a "b"', "l1\nl2", "a;b|c", "N/A", " ", None]
        preamble = self.choices(
            [["Título"], [None, None], list("abcd"), list("abc ")], k=self.randrange(3)
        )
        rows = [
            self.choices(cells, k=self.one(0, 2, 6, 6, 7, 7, 7, 9))
            for _ in range(self.randrange(8))
        ]
        return [*preamble, ["Stone ID", *self.sample(headers, 7)], *rows, *rows[:1]]

    def statement(self):
        header = "Data Lançamento, Data Contábil,Título,Descrição,Entrada(R$),Saída (R$),Saldo do Dia".split(
            ","
        )
        amounts = [
            "1.234,56",
            "1234.56",
            "1,234.56",
            "0,00",
            "",
            "nan",
            " 5 ",
            '"7"',
            "12345678,9",
            "1.234",
        ]
        rows = [
            [
                *self.choices(VALID_DATES[:2] * 4 + VALID_DATES + INVALID_DATES, k=2),
                *self.choices([*RARE_TEXTS, '" q"', '""'], k=2),
            ]
            + self.choices(amounts, k=self.one(1, 3, 3, 4))
            for _ in range(8)
        ]
        header = self.one(header, header, header, header[:-1], header[1:])
        return [["EXTRATO "], [], ["Conta", " 1"], header, *rows, rows[0]]

    def landing_file(self, file_id):
        folder = self.one(
            "bank2", "bank2", "bank2", "bank3", "bank3", "bank2/antigos", "downloads"
        )
        stem = self.mostly(
            [f"{folder[:5]}_recebimentos"],
            ["Recebimentos", "ContaCorrente", "notas", "bank1_bank3"],
        )
        extension = self.one(".csv", ".csv", ".csv", ".CSV", ".csv.part", ".xls")
        file_name = (stem if isinstance(stem, str) else "x") + extension
        buffer = io.StringIO()
        delimiter = "," if folder == "bank3" else self.choice(";,\t|")
        quoting = self.one(csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        writer = csv.writer(
            buffer,
            delimiter=delimiter,
            lineterminator=self.one("\n", "\r\n"),
            quoting=quoting,
        )
        writer.writerows(self.statement() if folder == "bank3" else self.grid())
        csv_text = self.one("", "\ufeff") + buffer.getvalue()
        (content,) = self.choices(
            [csv_text, csv_text.rstrip("\r\n"), "", None], [9, 4, 1, 1]
        )
        return file_id, folder, file_name, datetime(2026, 1, 1), content

    def bill(self):
        cardholders = [
            "ANA | Sisprime Master - 0123",
            " RUI-LIMA SISPRIME MASTERCARD",
            "|sisprime master -\u00a07 - 8",
        ]
        purchases = [
            "05/03/2025 Sabão - 2/10 1.234,56",
            " 05/03/2025 Loja 05/03/2025 1234,56\t",
            "99/99/2025 Nuvem 10,00 110,00 -5,00",
            "06/03/2025 Sem valor",
            "06/03/2025 saldo total 1,00",
        ]
        other_lines = ["Vencimento", "VENCE 10/04/2025", "venc 11/04/2025 12/04/2025"]
        other_lines += ["07/03/2025 Posto Total 9,00", "*Valor", "", None]
        return self.choices(
            [*cardholders, *["DATA Descrição"] * 5, *purchases * 3, *other_lines],
            k=self.randrange(1, 40),
        )
