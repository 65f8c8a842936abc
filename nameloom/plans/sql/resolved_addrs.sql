-- The distinct pairs of a node and a set address.
-- uses: resolver_eth_addresses
SELECT DISTINCT node, addr FROM resolver_eth_addresses WHERE addr <> '0x' || repeat('0', 40)
