"""Event declarations for the name service's standard contracts, used to bootstrap an event catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from nameloom.functions.hashing import labelhash

# Keyed by family and kind: the event name, then its fields in order as name:type. A leading * marks an indexed field.
STANDARD_EVENTS = {
    "registry": {
        "new_owner": "NewOwner *node:bytes32 *label:bytes32 owner:address",
        "registry_transfer": "Transfer *node:bytes32 owner:address",
        "new_resolver": "NewResolver *node:bytes32 resolver:address",
        "new_ttl": "NewTTL *node:bytes32 ttl:uint64",
    },
    "resolver": {
        "abi_changed": "ABIChanged *node:bytes32 *abi_content_type:uint256",
        "addr_changed": "AddrChanged *node:bytes32 addr:address",
        "address_changed": "AddressChanged *node:bytes32 coin_type:uint256 new_address:bytes",
        "authorisation_changed": "AuthorisationChanged *node:bytes32 *owner:address *target:address is_authorised:bool",
        "contenthash_changed": "ContenthashChanged *node:bytes32 hash:bytes",
        "interface_changed": "InterfaceChanged *node:bytes32 *interface_id:bytes4 implementer:address",
        "name_changed": "NameChanged *node:bytes32 name:string",
        "pubkey_changed": "PubkeyChanged *node:bytes32 x:bytes32 y:bytes32",
        "text_changed_v3": "TextChanged *node:bytes32 *indexed_key:string text_key:string",
        "text_changed_v4": "TextChanged *node:bytes32 *indexed_key:string text_key:string text_value:string",
        "version_changed": "VersionChanged *node:bytes32 new_version:uint64",
    },
    "registrar": {
        "name_migrated": "NameMigrated *labelhash:uint256 *owner:address expires:uint256",
        "registrar_registered": "NameRegistered *labelhash:uint256 *owner:address expires:uint256",
        "registrar_renewed": "NameRenewed *labelhash:uint256 expires:uint256",
        "registrar_transfer": "Transfer *from_address:address *to_address:address *labelhash:uint256",
    },
    "controller": {
        "registered_v3": "NameRegistered name:string *labelhash:bytes32 *owner:address cost:uint256 expires:uint256",
        "registered_v4": (
            "NameRegistered name:string *labelhash:bytes32 *owner:address base_cost:uint256 premium:uint256 "
            "expires:uint256"
        ),
        "controller_renewed": "NameRenewed name:string *labelhash:bytes32 cost:uint256 expires:uint256",
    },
    "wrapper": {
        "name_wrapped": "NameWrapped *node:bytes32 wire_name:bytes *owner:address fuses:uint32 expiry:uint64",
        "name_unwrapped": "NameUnwrapped *node:bytes32 *owner:address",
        "fuses_set": "FusesSet *node:bytes32 fuses:uint32",
        "expiry_extended": "ExpiryExtended *node:bytes32 expiry:uint64",
        "transfer_single": (
            "TransferSingle *operator:address *from_address:address *to_address:address token_id:uint256 "
            "amount:uint256"
        ),
        "transfer_batch": (
            "TransferBatch *operator:address *from_address:address *to_address:address token_ids:uint256[] "
            "amounts:uint256[]"
        ),
        "approval_for_all": "ApprovalForAll *owner:address *operator:address approved:bool",
    },
}


def event_catalog(
    spark: SparkSession, events: Mapping[str, Mapping[str, str]] = STANDARD_EVENTS
) -> DataFrame:
    """Build the ``event_catalog`` input table from event declarations."""
    rows = [
        build_catalog_row(family, kind, declaration)
        for family in events
        for kind, declaration in events[family].items()
    ]
    schema = (
        "kind string, family string, event_name string, signature string, "
        "params array<struct<name: string, abi_type: string, is_indexed: boolean>>"
    )
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(1)
        .withColumn("topic0", labelhash("signature"))
    )


def build_catalog_row(family: str, kind: str, declaration: str) -> dict:
    """Parse an event declaration into a catalog row, excluding ``topic0`` (the signature hash)."""
    event_name, *fields = declaration.split()
    params = [
        {
            "name": name.lstrip("*"),
            "abi_type": abi_type,
            "is_indexed": name.startswith("*"),
        }
        for name, abi_type in (field.split(":") for field in fields)
    ]
    signature = f"{event_name}({','.join(param['abi_type'] for param in params)})"
    return {
        "kind": kind,
        "family": family,
        "event_name": event_name,
        "signature": signature,
        "params": params,
    }
