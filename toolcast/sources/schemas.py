"""Input table schemas and warehouse table partitioning. All timestamps represent UTC."""

SCHEMAS = {
    "order_headers": """
        clientguid string, client_key string, custidclientguid string, completedate timestamp_ntz,
        orderstatus int, ordertypeid int, isdeleted int, syncdate timestamp_ntz""",
    "order_lines": """
        clientguid string, client_key string, orderidclientguid string, partnumber string,
        serialnumber string, quantity int, listprice decimal(18,2), miscallowance decimal(18,2),
        isdeleted int""",
    "order_line_types": "orderdetailid string, client_key string, linetypeid int, isdeleted int",
    "accounts": """
        clientguid string, client_key string, custtypeid int, positiontypeid int, shopref string,
        shoptype string, birthdate string, callday int, name1 string, name2 string,
        addr_isdeleted int, isdeleted int""",
    "item_catalog": "item string, line string, curr_item_price decimal(18,2), base_model string, tier int",
    "franchises": "client_key string, company string",
    "party_links": "clientguid string, clientkey string, partyid bigint",
    "purchase_export": "user_id string, timestamp_ms bigint",
    "order_ledger": """
        idx bigint, bpn string, guid string, partyid bigint, shopguid string, shoppartyid bigint,
        completedate timestamp_ntz, loaddate date, callday int, country string, linetype string,
        item_sku string, family string, major string, item_price decimal(18,2), base_model string,
        tier int, serialnumber_adj string""",
    "serial_guesses": "idx bigint, serialnumber_guess string",
    "device_status_log": """
        recordid bigint, deviceid string, bundlenumber string, bundleupdatedate string,
        recordcreateddate timestamp_ntz, platformtype string, dealerid bigint, bpnumber string,
        market string, firsttimeactivateddate date, subscribedstatus string, bundledid bigint,
        bundleupdatedby string, licenserecordid bigint, lastupgradefree int, serialnumber string""",
    "opportunities": """
        opportunityid bigint, bpnumber string, platform string, cartridgeelectronicserialnumber string,
        upgradedate date, customerphone string, notes string""",
    "opportunity_upgrades": "opportunityid bigint, upgradedate date",
}

# Month-partitioned tables: table name -> (DATE partition column, non-null time column it is derived from).
MONTH_COLUMNS = {
    "order_ledger": ("completemonth", "completedate"),
    "monthly_training": ("date_predict", "date_predict"),
    "monthly_training_serials": ("date_predict", "date_predict"),
    "monthly_product_lines": ("date_predict", "date_predict"),
    "monthly_technicians": ("date_predict", "date_predict"),
    "yearly_training": ("date_predict", "date_predict"),
    "yearly_training_serials": ("date_predict", "date_predict"),
    "shop_loyalty_history": ("date_predict", "date_predict"),
}
