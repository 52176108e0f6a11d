SELECT incoming.seq AS in_seq, outgoing.seq AS out_seq, incoming.to_account AS account_id,
       incoming.gbp_amount,
       epoch_us(outgoing.event_time) - epoch_us(incoming.event_time) AS delay_micros
FROM accepted_payments AS incoming
JOIN accepted_payments AS outgoing
  ON outgoing.from_account = incoming.to_account AND outgoing.gbp_amount = incoming.gbp_amount
WHERE incoming.gbp_amount > 0 AND delay_micros BETWEEN 1 AND 3_600_000_000
