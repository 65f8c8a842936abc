"""Name service protocol constants: special values, well-known nodes and groups of event kinds."""

ZERO_ADDRESS = "0x" + "0" * 40

# Namehashes of the root (empty name), "eth", "reverse" and "addr.reverse".
ROOT_NODE = "0x" + "0" * 64
ETH_NODE = "0x93cdeb708b7545dc668eb9280176169d1c33cfd8ed6f04690a0bcc88a93fc4ae"
REVERSE_NODE = "0xa097f6721ce401e757d1223a763fef49b8b5f90bb18567ddb86fd205dff71d34"
ADDR_REVERSE_NODE = "0x91d1777781884d03a6757a803996e38de2a42967fb37eeaca72729271025a9e2"

# Function selector for setName(bytes32,string).
SET_NAME_SELECTOR = "0x77372213"

# How long an expired name can still be renewed before it is released.
GRACE_DAYS = 90

WEI_PER_ETH = 1e18

# Annual list prices in USD. Short labels are priced by length; all others use the standard rate.
SHORT_LABEL_USD_PER_YEAR = {3: 640.0, 4: 160.0}
STANDARD_USD_PER_YEAR = 5.0

OWNER_KINDS = ("new_owner", "registry_transfer")
NODE_KINDS = (*OWNER_KINDS, "new_resolver")
REGISTRY_KINDS = (*NODE_KINDS, "new_ttl")

TEXT_KINDS = ("text_changed_v3", "text_changed_v4")
FORWARD_KINDS = ("addr_changed", "address_changed", *TEXT_KINDS)
PROFILE_KINDS = (*FORWARD_KINDS, "contenthash_changed", "name_changed")
RECORD_KINDS = (
    *PROFILE_KINDS,
    "pubkey_changed",
    "abi_changed",
    "interface_changed",
    "authorisation_changed",
)
RESOLVER_KINDS = (*RECORD_KINDS, "version_changed")

REGISTRATION_PERIOD_KINDS = (
    "name_migrated",
    "registrar_registered",
    "registrar_renewed",
)
REGISTRAR_KINDS = (*REGISTRATION_PERIOD_KINDS, "registrar_transfer")

REGISTRATION_KINDS = ("registered_v3", "registered_v4")
CONTROLLER_KINDS = (*REGISTRATION_KINDS, "controller_renewed")
LEDGER_KINDS = (*CONTROLLER_KINDS, "name_migrated")

WRAPPED_STATE_KINDS = (
    "name_wrapped",
    "fuses_set",
    "expiry_extended",
    "transfer_single",
    "transfer_batch",
)
WRAPPER_KINDS = (*WRAPPED_STATE_KINDS, "name_unwrapped", "approval_for_all")
