SELECT channel, x_name, id, x_fee, x_fee_fba, x_item_id FROM x_marketplace_sku
QUALIFY row_number() OVER (PARTITION BY channel, x_name ORDER BY id) = 1
