WITH judged AS {{judged_offers}}
SELECT * FROM {{attribute_texts}}
