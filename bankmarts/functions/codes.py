"""Status and type codes that the marts test.

Codes are matched exactly, with no trimming or case folding: a value such as
'chiuso' or 'RETAIL ' is an unknown code and takes the "none of these" path.
"""

from __future__ import annotations

# Customer status that marks a churned (closed) customer.
CUSTOMER_CLOSED = "CHIUSO"
# Customer status of a customer whose relation is on hold.
CUSTOMER_SUSPENDED = "SOSPESO"

# Account status counted as an active account.
ACCOUNT_ACTIVE = "ATTIVO"

# Transaction status of a settled transaction.
TRANSACTION_COMPLETED = "COMPLETATO"
# Status of a transaction that a later row settles; every other non-NULL status is final.
TRANSACTION_PENDING = "IN_ATTESA"

# Transaction types: salary credit, card payment, incoming and outgoing
# transfer, cash withdrawal.
SALARY = "ACCREDITO_STIPENDIO"
CARD_PAYMENT = "PAGAMENTO_CARTA"
TRANSFER_IN = "BONIFICO_IN"
TRANSFER_OUT = "BONIFICO_OUT"
WITHDRAWAL = "PRELIEVO"
TRANSACTION_TYPES = (SALARY, CARD_PAYMENT, TRANSFER_IN, TRANSFER_OUT, WITHDRAWAL)

# Transaction channels: app, web, point of sale, cash machine, branch.
CHANNELS = ("APP", "WEB", "POS", "ATM", "FILIALE")
# Channels counted as digital.
DIGITAL_CHANNELS = ("APP", "WEB")

# Spending category whose outflows count as investments.
INVESTMENT = "INVESTMENT"

# Complaint statuses: open, being handled, closed.
COMPLAINT_OPEN = "APERTO"
COMPLAINT_IN_PROGRESS = "IN_LAVORAZIONE"
COMPLAINT_CLOSED = "CHIUSO"
# Complaint priorities counted as high or critical.
HIGH_PRIORITIES = ("ALTA", "URGENTE")
# Complaint outcomes: accepted, rejected.
COMPLAINT_ACCEPTED = "ACCETTATO"
COMPLAINT_REJECTED = "RIFIUTATO"

# For each coded raw column, the values some mart tests.  Every other stored
# value, NULL included, is unknown to the marts.
RECOGNISED_CODES: dict[tuple[str, str], tuple[str, ...]] = {
    ("clienti", "stato"): (CUSTOMER_CLOSED,),
    ("clienti", "segmento"): (),
    ("clienti", "genere"): (),
    ("conti", "stato"): (ACCOUNT_ACTIVE,),
    ("movimenti", "tipo_operazione"): TRANSACTION_TYPES,
    ("movimenti", "categoria"): (INVESTMENT,),
    ("movimenti", "canale"): CHANNELS,
    ("movimenti", "stato"): (TRANSACTION_COMPLETED,),
    ("reclami", "stato"): (COMPLAINT_OPEN, COMPLAINT_IN_PROGRESS, COMPLAINT_CLOSED),
    ("reclami", "priorita"): HIGH_PRIORITIES,
    ("reclami", "esito"): (COMPLAINT_ACCEPTED, COMPLAINT_REJECTED),
}
